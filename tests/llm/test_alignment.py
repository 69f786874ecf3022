import os
import random
from collections import Counter, defaultdict
from dataclasses import replace
from hashlib import sha256
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from radiolake.llm import alignment, queries
from radiolake.llm.kernels.tokens import align
from radiolake.llm.vocabularies import read_tokenizers
from tests.support.compare import assert_same_rows, collect_by_key, collect_rows

EDGE_CASE_TEXTS = [
    *(
        None,
        "",
        " ",
        "  ",
        "a ",
        " a",
        "a  b   c",
        "a\n b",
        "a \nb",
        "a\n \n b",
        "a\xa0 \xa0 b",
    ),
    *(
        "<|endoftext|> <s> </s> <unk> <0x41>",
        "un▁marked word",
        "it's we 're",
        "\x00 \x1c x",
    ),
    *(
        "😀 日本語のテキスト\u3000 é è à ",
        "x" * 5_000,
        " " * 500 + "y",
        "12345 67,8",
        "\ufffd ﬁ",
    ),
]


@pytest.fixture(scope="module")
def files() -> list[Path]:
    return [
        Path(os.environ["TOKENIZER_DIR"]) / name for name in queries.TOKENIZER_FILES
    ]


@pytest.fixture(scope="module")
def tokenizers(files):
    return read_tokenizers(*files)


@pytest.fixture(scope="module")
def slowly(files):
    """Reference aligner: token counts, groups and links from byte overlap on unsegmented text."""
    tokenizer_a = Tokenizer.from_file(str(files[0]))
    tokenizer_b = SentencePieceProcessor(model_file=str(files[1]))
    tokenizer_a.encode_special_tokens = True
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    non_printable = [byte for byte in range(256) if byte not in printable]
    char_to_byte = {chr(byte): byte for byte in printable} | dict(
        zip(map(chr, range(256, 512)), non_printable)
    )

    def decode_a(token: int) -> bytes:
        return bytes(char_to_byte[char] for char in tokenizer_a.id_to_token(token))

    def decode_b(token: int) -> bytes:
        piece = tokenizer_b.id_to_piece(token)
        return (
            bytes.fromhex(piece[3:5])
            if tokenizer_b.is_byte(token)
            else piece.replace("▁", " ").encode()
        )

    def align_text(
        text: str | None,
    ) -> tuple[int, int, list[str], list[tuple[int, int]]]:
        if not text:
            return 0, 0, [], []
        ids_a = tokenizer_a.encode(f" {text}", add_special_tokens=False).ids
        ids_b = tokenizer_b.encode(text)
        tokenizations = list(map(decode_a, ids_a)), list(map(decode_b, ids_b))
        if any(b"".join(tokens) != f" {text}".encode() for tokens in tokenizations):
            return 0, 0, [], []
        byte_to_token = (
            [i for i, token in enumerate(tokens) for _ in token]
            for tokens in tokenizations
        )
        links = sorted(set(zip(*byte_to_token)))
        groups = []
        for pos_a, pos_b in links:
            if not groups or pos_a not in groups[-1][0] and pos_b not in groups[-1][1]:
                groups.append(({}, {}))
            groups[-1][0][pos_a], groups[-1][1][pos_b] = str(ids_a[pos_a]), str(
                ids_b[pos_b]
            )
        serialized = [
            "|".join(",".join(side.values()) for side in group) for group in groups
        ]
        return (
            len(ids_a),
            len(ids_b),
            serialized,
            [(ids_a[i], ids_b[j]) for i, j in links],
        )

    return align_text


def compute_expected_metrics(
    reference_align, rows: list[tuple]
) -> tuple[list[tuple], list[tuple]]:
    aligned = [reference_align(text) for _, text in rows]
    counts = Counter(pair for *_, links in aligned for pair in set(links))
    max_counts = defaultdict(int)
    for (a_id, _), count in counts.items():
        max_counts[a_id] = max(max_counts[a_id], count)
    metrics = []
    for (doc_id, _), (n_a, n_b, groups, links) in zip(rows, aligned):
        n_best = sum(counts[pair] == max_counts[pair[0]] for pair in links)
        total = sum(counts[pair] for pair in links)
        serialized = ";".join(groups)
        digest = sha256(serialized.encode()).hexdigest() if groups else ""
        metrics.append(
            (
                doc_id,
                n_a,
                n_b,
                len(groups),
                len(links),
                n_best,
                total,
                digest,
                serialized,
            )
        )
    return metrics, [
        (*pair, count, count == max_counts[pair[0]]) for pair, count in counts.items()
    ]


def test_report_matches_reference_alignment(spark, corpus, documents, slowly):
    expected, _ = compute_expected_metrics(
        slowly, [(row["doc_id"], row["text"]) for row in documents]
    )
    assert_same_rows(
        queries.token_alignment(spark, corpus), [row[:-1] for row in expected]
    )


@pytest.mark.parametrize("in_segments", [True, False])
def test_splitting_at_spaces_preserves_tokenization(tokenizers, slowly, in_segments):
    rng = random.Random(2)
    fragments = [
        *" " * 8,
        *"\n\t\r\x0b\x1c\x85\xa0\u180e\u2003\u2028\u3000ab'sé1.😀",
        "ing",
        "'ll",
    ]
    texts = [
        "".join(rng.choices(fragments, k=rng.randint(1, 12))) for _ in range(5_000)
    ]
    texts += EDGE_CASE_TEXTS[1:]
    assert tokenizers.splits_at_spaces
    results = align(*tokenizers.open(), [text.encode() for text in texts], in_segments)
    for text, result in zip(texts, results, strict=True):
        n_a, n_b, groups, links = slowly(text)
        assert result[:4] == (n_a, n_b, len(groups), ";".join(groups).encode()), repr(
            text
        )
        assert [divmod(link, 32_000) for link in result.links.tolist()] == links


@pytest.mark.parametrize("max_broadcast_pairs", [0, 10**6])
def test_duplicate_texts_are_aligned_once_and_counted_per_row(
    make_docs, tokenizers, slowly, monkeypatch, max_broadcast_pairs
):
    monkeypatch.setattr(alignment, "_ALIGNED_BYTES", 2_000)
    rows = list(
        enumerate(
            EDGE_CASE_TEXTS + ["unaligned tokenizers"] * 40 + ["unalike", "unalike"]
        )
    )
    rows += [rows[-1], (None, "no id"), (None, None), (3, "a shared id")]
    docs = make_docs(rows).withColumns(
        dict.fromkeys(["key", "copies", "n_a", "salt"], F.lit("x"))
    )
    metrics, pairs = compute_expected_metrics(slowly, rows)
    aligned = alignment.align_corpus(docs, tokenizers, with_groups=True)
    assert aligned.texts.count() == len({text or "" for _, text in rows})
    assert_same_rows(aligned.pairs.select("a_id", "b_id", "count", "best"), pairs)
    assert_same_rows(
        alignment.compute_document_metrics(docs, aligned, max_broadcast_pairs), metrics
    )


def test_metrics_match_hand_computed_example(make_docs, tokenizers):
    # Tokenizer A encodes " 12" as one token, B as a space and two digits. " the" is one in both.
    docs = make_docs(["12 the", "the the"])
    aligned = alignment.align_corpus(docs, replace(tokenizers, splits_at_spaces=False))
    rows = collect_by_key(alignment.compute_document_metrics(docs, aligned), "doc_id")
    assert list(rows[0].values())[1:7] == [2, 4, 2, 4, 4, 5]
    assert list(rows[1].values())[1:7] == [2, 2, 2, 2, 2, 4]


@pytest.mark.parametrize("texts", [[], [None, "", "▁"]])
def test_corpus_without_tokens_has_zero_metrics(make_docs, tokenizers, texts):
    docs = make_docs(texts)
    rows = collect_rows(
        alignment.compute_document_metrics(
            docs, alignment.align_corpus(docs, tokenizers)
        )
    )
    assert [list(row.values())[1:] for row in rows] == [[0] * 6 + ["", None]] * len(
        texts
    )
