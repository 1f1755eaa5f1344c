"""Builders for small corpus test tables. All texts, addresses and numbers are synthetic."""

import random

import pyarrow as pa
import pyarrow.parquet as pq

# Covers null and empty text, whitespace variants, special tokens and Unicode edge cases.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "two Words",
    "same text twice over",
    "same text twice over",
    "He's 12,345 THEY'LL ''s a.'s !!!'t \n\n  x  \n",
    "a<|endoftext|>b <|startoftext|> <|ENDOFTEXT|> <|endoftext |>  <|endoftext|>\n",
    "cafe\u0301 \u0301x \u039f\u0394\u039f\u03a3 \u0130stanbul \u01c5 \u1e9e \u00aa\u00b2\u00bd \u212b",
    "no\u00a0break\u2003em\u0085next\u200bzero\x1cfile\x00nul\ufeffmark \u00a0 x\u00a0  y\u00ad",
    "日本語のテキスト、句読点。 한국어 \u1112\u1161\u11ab ١٢٣ नमस्ते 👩‍👩‍👧 😀😀😀",
    "aaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaa ....................... hahahahahahahahahaha </w> a</w>",
]

_SYLLABLES = {
    "north": "sk vy rr kj th ug or",
    "south": "la mi no ta ci ña be",
    "east": "жи ро ва ск не ду ла",
}


def prose(seed, n_words, language="north"):
    """Generate sentences of synthetic words with a skewed word frequency distribution."""
    rng = random.Random(f"{seed} {language}")
    syllables = _SYLLABLES[language].split()
    words = (
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )
    return " ".join(
        word + rng.choice(["", "", "", "", "", "", ",", "."]) for word in words
    )


def documents(texts, ids=None, **columns):
    ids = range(len(texts)) if ids is None else ids
    return pa.table(
        {
            "doc_id": pa.array(ids, pa.int64()),
            "text": pa.array(texts, pa.string()),
            **columns,
        }
    )


def pages(htmls, urls=None):
    urls = [None] * len(htmls) if urls is None else urls
    columns = [
        pa.array(range(len(htmls)), pa.int64()),
        pa.array(urls, pa.string()),
        pa.array(htmls, pa.string()),
    ]
    return pa.table(columns, ["page_id", "url", "html"])


def embeddings(vectors, labels=None, ids=None):
    ids = ids or range(len(vectors))
    labels = [0] * len(vectors) if labels is None else labels
    columns = [
        pa.array(ids, pa.int64()),
        pa.array(list(vectors), pa.list_(pa.float32())),
        pa.array(labels, pa.int32()),
    ]
    return pa.table(columns, ["vec_id", "embedding", "label"])


def labels(quality_by_id):
    return pa.table(
        {
            "doc_id": pa.array(quality_by_id, pa.int64()),
            "quality": pa.array(quality_by_id.values(), pa.int32()),
        }
    )


def write_language_corpus(corpus_dir, **tables):
    for name, table in tables.items():
        pq.write_table(table, corpus_dir / f"{name}.parquet")
    return str(corpus_dir)


def collect_ordered_values(df, column):
    """Collect the values of ``column``, ordered by the DataFrame's first column."""
    return df.toArrow().sort_by(df.columns[0])[column].to_pylist()
