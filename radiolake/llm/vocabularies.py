"""Load a pair of tokenizer files on the driver so they can be shipped to executors."""

import os
from dataclasses import dataclass, field
from itertools import count
from pathlib import Path

import pyarrow as pa

from radiolake.llm.kernels.tokens import WHITESPACE_BYTES, TokenizerAdapter

MAX_FILE_BYTES = 64 * 2**20

# SentencePiece encodes a space as this character.
_SPACE_MARKER = "▁"


@dataclass(frozen=True)
class TokenizerPair:
    """A byte-level BPE tokenizer (A) and a SentencePiece model that adds a leading space (B).

    ``spellings`` maps each tokenizer's token ids to their bytes. ``splits_at_spaces`` is true if
    neither vocabulary has a token that spans a word and the space after it.
    """

    files: tuple[bytes, bytes] = field(repr=False)
    spellings: tuple[pa.Array, pa.Array] = field(repr=False)
    splits_at_spaces: bool

    def open(self) -> tuple[TokenizerAdapter, TokenizerAdapter]:
        """Load both tokenizers. Special-token strings are encoded as plain text."""
        bpe, spm = _load(*self.files)

        def encode_bpe(texts: list[str]) -> list[list[int]]:
            return [
                encoding.ids
                for encoding in bpe.encode_batch_fast(texts, add_special_tokens=False)
            ]

        def encode_spm(texts: list[str]) -> list[list[int]]:
            return spm.encode([text[1:] for text in texts], num_threads=1)

        return TokenizerAdapter(encode_bpe, self.spellings[0]), TokenizerAdapter(
            encode_spm, self.spellings[1]
        )


def read_tokenizers(bpe_path: str | Path, spm_path: str | Path) -> TokenizerPair:
    """Read a tokenizer pair from local ``tokenizers`` JSON and SentencePiece model files."""
    paths = Path(bpe_path), Path(spm_path)
    for path in paths:
        if path.stat().st_size > MAX_FILE_BYTES:
            raise ValueError(f"{path} is too large to send to every task")
    files = tuple(path.read_bytes() for path in paths)
    bpe, spm = _load(*files)
    vocabs = _byte_level_token_bytes(bpe), _sentencepiece_token_bytes(spm)
    splits_at_spaces = not any(
        _crosses_word_boundary(token) for vocab in vocabs for token in vocab
    )
    return TokenizerPair(
        files, tuple(pa.array(vocab, pa.binary()) for vocab in vocabs), splits_at_spaces
    )


def _load(bpe_bytes: bytes, spm_bytes: bytes) -> tuple:
    """Deserialize both tokenizers. Imports are lazy as no other operator needs these libraries."""
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    # Avoid oversubscription: Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    bpe = Tokenizer.from_buffer(bpe_bytes)
    bpe.encode_special_tokens = True
    bpe.no_truncation()
    bpe.no_padding()
    return bpe, SentencePieceProcessor(model_proto=spm_bytes)


def _byte_level_token_bytes(tokenizer) -> list[bytes]:
    """Return the raw bytes of each token in a byte-level BPE vocabulary.

    Visible Latin-1 bytes are stored as themselves, and the rest as code points from U+0100 up.
    """
    remapped_bytes = (
        byte for byte in range(256) if chr(byte) == " " or not chr(byte).isprintable()
    )
    to_latin1 = dict(zip(count(256), remapped_bytes))
    tokens = (
        tokenizer.id_to_token(token_id) or ""
        for token_id in range(tokenizer.get_vocab_size())
    )
    return [token.translate(to_latin1).encode("latin-1", "replace") for token in tokens]


def _sentencepiece_token_bytes(model) -> list[bytes]:
    def id_to_bytes(token_id: int) -> bytes:
        piece = model.id_to_piece(token_id)
        if model.is_byte(token_id):
            return bytes([int(piece.strip("<>"), 16)])
        return piece.replace(_SPACE_MARKER, " ").encode()

    return [id_to_bytes(token_id) for token_id in range(model.get_piece_size())]


def _crosses_word_boundary(token: bytes) -> bool:
    return any(
        word and not word.endswith(WHITESPACE_BYTES) for word in token.split(b" ")[:-1]
    )
