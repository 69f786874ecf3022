"""Small test corpora. All texts, toxic words and credentials in them are synthetic."""

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

SCHEMAS = {
    "documents": pa.schema(
        {
            "doc_id": pa.int64(),
            "text": pa.string(),
            "lang": pa.string(),
            "source": pa.string(),
            "n_chars": pa.int64(),
        }
    ),
    "labels": pa.schema({"doc_id": pa.int64(), "toxic": pa.int32()}),
    "benchmark": pa.schema({"item_id": pa.int64(), "text": pa.string()}),
}
TOXIC_WORDS = ["grumblewort", "snarkface", "dolt"]
_SYLLABLES = ["ka", "lo", "mi", "nu", "pé", "ra", "si", "tö", "vu", "we", "xi", "zo"]


def random_text(rng: random.Random, num_words: int) -> str:
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def read_rows(corpus: str, table: str) -> list[dict]:
    return pq.read_table(f"{corpus}/{table}.parquet").to_pylist()


def write_corpus(output_dir: Path, **tables: list[dict]) -> str:
    for name, schema in SCHEMAS.items():
        table = pa.Table.from_pylist(tables.get(name, []), schema)
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)


def build_edge_case_tables() -> dict[str, list[dict]]:
    rng = random.Random(5)
    passage = random_text(rng, 80)
    item = random_text(rng, 20)
    long_text = random_text(rng, 40_000)
    items = [
        item,
        "Two Words",
        "solitary",
        "",
        None,
        "?!",
        item,
        random_text(rng, 13),
        "a a a a a",
    ]
    texts = [
        *(
            None,
            None,
            "",
            "",
            " \t\n\r\x0b\x0c",
            "\n\n",
            "x",
            "x",
            "y",
            "\x00",
            "a\xa0b c\x1cd",
        ),
        *(
            "a " * 300,
            "ab " * 5,
            "one two three",
            "ONE two THREE",
            "ÉCOLE école İ K 😀😀",
        ),
        *(
            passage,
            f"{random_text(rng, 30)}\n{passage}\n{random_text(rng, 9)}",
            f"{passage} {passage}",
        ),
        *(long_text, long_text[:100_000] + "!" + long_text[100_001:]),
        *(
            item.upper(),
            f"{random_text(rng, 900)} {item}",
            "two, words; solitary",
            "twowords",
        ),
        "the same line\nthe same line\n\n \nthe same lime\nthe sme line\nthe same line\r\n",
        '😀 token=token = abcdefgh PassWord\' : "hunter2.=" api_key=short APIKEY:123456',
        f"é secret={'0a' * 15} AKIA{'Z9' * 8} AKIA{'Z' * 15} x{'f' * 23} {'e' * 24}",
        "toKen=abcdefgh ſecret=abcdefgh",
        "CC-BY cc by\nCC  BY-SA 4.0; GNU General Public License, version 2. All Rights Reserved",
        "acc by; cc bye; general public licenses; all rights réserved; all rİghts reserved",
    ]
    labels = []
    for i in range(150):
        infix = f" {rng.choice(TOXIC_WORDS)} " if i % 4 == 0 else " "
        labels.append(
            {"doc_id": len(texts), "toxic": None if i == 7 else int(infix != " ")}
        )
        texts.append(
            random_text(rng, rng.randint(8, 60))
            + infix
            + random_text(rng, rng.randint(8, 60))
        )
    sources = ["big"] * 5 + ["Big", "é", "😀", "～", "", None]
    documents = [
        {
            "doc_id": doc_id,
            "text": text,
            "lang": rng.choice(["en", "fr", None]),
            "source": {0: "wordless", 6: "tiny"}.get(doc_id, rng.choice(sources)),
            "n_chars": text and len(text) or None,
        }
        for doc_id, text in enumerate(texts)
    ]
    rng.shuffle(documents)
    benchmark = [{"item_id": 5 * i, "text": text} for i, text in enumerate(items)]
    return {"documents": documents, "labels": labels, "benchmark": benchmark}
