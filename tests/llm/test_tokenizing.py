"""Test both byte-pair encoders and the decoder, using the tokenizers library as the reference."""

import hashlib
import json
import random
import string

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cardwright.errors import ConfigurationError
from cardwright.llm import queries, transducer
from cardwright.llm import vocabulary as vocabulary_module
from cardwright.llm.token_counts import BatchBpeEncoder, count_tokens
from cardwright.llm.transducer import Decoder, Encoder, SymbolTransducer
from cardwright.llm.vocabulary import Vocabulary
from tests.builders import collect_by_key, stored_rows
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    collect_ordered_values,
    prose,
    write_language_corpus,
)

LONG_WORD = "".join(random.Random(1).choices(string.ascii_lowercase, k=30_000))
TEXTS = [*EDGE_CASE_TEXTS, LONG_WORD, "!" * 20_001, prose(1, 250_000)]


def reference_token_ids(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def packed(ids):
    return np.array(ids, "<u4").tobytes()


def test_token_counts_ids_and_decoded_texts_match_reference(spark, any_tokenizer):
    vocabulary, tokenizer = any_tokenizer
    docs_df = spark.createDataFrame(documents(TEXTS))
    expected = [reference_token_ids(tokenizer, text) for text in TEXTS]

    assert collect_ordered_values(
        count_tokens(docs_df, vocabulary), "n_tokens"
    ) == list(map(len, expected))
    actual = collect_by_key(
        transducer.decode(transducer.encode(docs_df, vocabulary), vocabulary),
        "doc_id",
        "ids",
        "decoded",
    )
    decoded = tokenizer.decode_batch(expected, skip_special_tokens=False)
    assert actual == dict(enumerate(zip(map(packed, expected), decoded)))


def test_tokenization_matches_reference_for_latin_and_sampled_unicode(any_tokenizer):
    vocabulary, tokenizer = any_tokenizer
    code_points = [
        *range(0x400),
        *range(0x400, 0xD800, 23),
        *range(0xE000, 0x20000, 61),
    ]
    texts = [
        f"A{chr(code)}b {chr(code) * 2}1 '{chr(code)}.  {chr(code)} "
        for code in code_points
    ]
    expected = [reference_token_ids(tokenizer, text) for text in texts]

    ids, lengths = BatchBpeEncoder(vocabulary).encode(pa.array(texts))
    assert [
        token_ids.tolist() for token_ids in np.split(ids, np.cumsum(lengths)[:-1])
    ] == expected


def test_chunk_boundaries_and_full_cache_do_not_change_output(
    any_tokenizer, monkeypatch
):
    monkeypatch.setattr(vocabulary_module, "MEMO_WORDS", 7)
    vocabulary, tokenizer = any_tokenizer
    text = " ".join(filter(None, EDGE_CASE_TEXTS))
    encoder = Encoder(vocabulary)
    decoder = Decoder(vocabulary)
    ids = reference_token_ids(tokenizer, text)

    for chunk_size in (1, 2, 3, 17):
        chunks = (
            text[start : start + chunk_size]
            for start in range(0, len(text), chunk_size)
        )
        assert b"".join(encoder.stream(chunks)) == packed(ids)
        id_chunks = np.array_split(np.array(ids), len(ids) // chunk_size)
        assert "".join(decoder.stream(id_chunks)) == tokenizer.decode(
            ids, skip_special_tokens=False
        )
    assert BatchBpeEncoder(vocabulary).encode(pa.array([text]))[0].tolist() == ids


def test_incremental_encoding_of_partial_words_matches_reference(
    any_tokenizer, monkeypatch
):
    monkeypatch.setattr(transducer, "LONG_WORD", 0)
    (vocabulary, tokenizer), rng = any_tokenizer, random.Random(3)
    fragments = [
        *"aelrsT'!.=<|>1 \n\u00a0\u0301\u0338\u0130\u03a3\u1112\u1161\u11ab日。😀",
        "the",
        "!!!",
        "<|endoftext|>",
    ]
    encoder = Encoder(vocabulary)
    for _ in range(3000):
        text, chunk_size = "".join(
            rng.choices(fragments, [rng.random() ** 3 for _ in fragments], k=40)
        ), rng.randint(1, 7)
        chunks = (
            text[start : start + chunk_size]
            for start in range(0, len(text), chunk_size)
        )
        assert b"".join(encoder.stream(chunks)) == packed(
            reference_token_ids(tokenizer, text)
        ), text


def test_emits_tokens_before_long_word_is_fully_consumed(word_tokenizer):
    vocabulary = word_tokenizer[0]
    consumed = []
    emitted = ""

    def iter_letters():
        for letter in LONG_WORD:
            consumed.append(letter)
            yield letter

    for ids in Encoder(vocabulary).stream(iter_letters()):
        assert len(consumed) - len(emitted) < 400
        emitted += "".join(map(vocabulary.tokens.get, np.frombuffer(ids, "<u4")))
    assert emitted == f"{LONG_WORD}</w>"


def test_lookahead_covers_merge_chain_where_first_token_depends_on_last_symbol():
    merges = [(left, left + 1, 100 + left) for left in reversed(range(40))]
    symbol_transducer = SymbolTransducer(merges)
    assert (
        symbol_transducer.merge(list(range(40)))[0]
        != symbol_transducer.merge(list(range(41)))[0]
    )
    assert symbol_transducer.lookahead == 40


@settings(max_examples=150, deadline=None, database=None, derandomize=True)
@given(st.integers(0, 10**9))
def test_streaming_matches_batch_merge_for_any_merge_list(seed):
    rng, merges = random.Random(seed), {}
    for _ in range(rng.randint(0, 12)):
        merges.setdefault(
            (rng.randrange(3 + len(merges)), rng.randrange(3 + len(merges))),
            3 + len(merges),
        )
    symbol_transducer = SymbolTransducer(
        [(*pair, merged) for pair, merged in merges.items()]
    )
    symbols = rng.choices(range(3), weights=[rng.random() for _ in range(3)], k=400)
    assert list(
        symbol_transducer.advance([], iter(symbols), ends=True)
    ) == symbol_transducer.merge(symbols)


def test_decoding_arbitrary_ids_matches_reference(any_tokenizer):
    vocabulary, tokenizer = any_tokenizer
    rng = random.Random(2)
    decoder = Decoder(vocabulary)
    for _ in range(300):
        ids = [
            rng.choice([rng.randrange(256), rng.randrange(60_000)]) for _ in range(8)
        ]
        assert "".join(decoder.stream(np.array(ids)[:, None])) == tokenizer.decode(
            ids, skip_special_tokens=False
        )


def test_readable_decoding_restores_words_and_tolerates_corrupt_ids(
    spark, word_tokenizer
):
    vocabulary, tokenizer = word_tokenizer
    ids = packed(reference_token_ids(tokenizer, "Größe  matters 😀<|endoftext|>"))
    encoded_df = spark.createDataFrame(
        pa.table({"n": [0, 1, 2], "ids": [ids, None, b"\xff" * 4 + ids + b"\x01"]})
    )
    decoded = collect_ordered_values(
        transducer.decode(encoded_df, vocabulary, readable=True), "decoded"
    )
    assert decoded == [
        "größe matters 😀 <|endoftext|>",
        "",
        "größe matters 😀 <|endoftext|>",
    ]


@pytest.mark.parametrize(
    "change", [{"dropout": 0.1}, {"merges": [["th", "e"], ["t", "h"]]}]
)
def test_rejects_unsupported_tokenizer_config(word_tokenizer, tmp_path, change):
    spec = json.loads(word_tokenizer[1].to_str())
    spec["model"] |= change
    (tmp_path / "changed.json").write_text(json.dumps(spec))
    with pytest.raises(ConfigurationError):
        Vocabulary(tmp_path / "changed.json")


def test_over_limit_is_set_only_above_2048_tokens(spark, tmp_path):
    corpus_dir = write_language_corpus(
        tmp_path, documents=documents(["a " * 2048, "a " * 2049, None, "é"])
    )
    actual = collect_by_key(
        queries.token_counts(spark, corpus_dir),
        "doc_id",
        "n_bytes",
        "n_tokens",
        "over_limit",
    )
    assert actual == {
        0: (4096, 2048, False),
        1: (4098, 2049, True),
        2: (0, 0, False),
        3: (2, 1, False),
    }


def test_sample_corpus_round_trip_digests_match_reference(
    spark, sample_dir, word_tokenizer
):
    def compute_digests(text):
        ids = reference_token_ids(word_tokenizer[1], text)
        decoded = word_tokenizer[1].decode(ids, skip_special_tokens=False)
        return (
            len(ids),
            hashlib.sha256(packed(ids)).hexdigest(),
            hashlib.sha256(decoded.encode()).hexdigest(),
        )

    actual = collect_by_key(
        queries.token_round_trip(spark, sample_dir),
        "doc_id",
        "n_tokens",
        "ids_sha256",
        "decoded_sha256",
    )
    assert actual == {
        row["doc_id"]: compute_digests(row["text"])
        for row in stored_rows(sample_dir, "documents")
    }
