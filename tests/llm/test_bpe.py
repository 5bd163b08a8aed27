"""Test the BPE automaton against sequential merges and the tokenizers library."""

import hashlib
import os
import random
from itertools import product
from pathlib import Path

import pytest
from tokenizers import Tokenizer

from editpulse.llm import queries
from editpulse.llm.bpe import BpeTokenizer
from editpulse.llm.merge_automaton import MergeAutomaton
from tests.compare import physical_plan
from tests.llm.corpus import DOCS_SCHEMA, prose, read_rows
from tests.tables import create_dataframe


def tokenizer_file(name: str) -> str:
    return str(Path(os.environ["TOKENIZER_DIR"], name))


def apply_merges_sequentially(word: bytes, merges: list[tuple]) -> list[int]:
    tokens = list(word)
    for left, right, merged in merges:
        for i in range(len(tokens)):
            if tokens[i : i + 2] == [left, right]:
                tokens[i : i + 2] = [merged]
    return tokens


@pytest.mark.parametrize("seed", range(12))
def test_automaton_matches_sequential_merges_on_short_words(seed):
    rng = random.Random(seed)
    vocab = [bytes([byte]) for byte in range(256)]
    merges = []
    while len(merges) < 25:
        left, right = rng.choices([97, 98, *range(256, len(vocab))], k=2)
        if len(merged := vocab[left] + vocab[right]) < 7 and merged not in vocab:
            merges.append((left, right, len(vocab)))
            vocab.append(merged)
    automaton = MergeAutomaton(
        {id: (token, True, True) for id, token in enumerate(vocab)}, merges
    )
    for length in range(10):
        for word in map(bytes, product(b"ab", repeat=length)):
            assert automaton.encode(word) == apply_merges_sequentially(word, merges)


def make_edge_case_texts() -> list[str | None]:
    rng = random.Random(1)
    texts = [
        None,
        "",
        " \n",
        "It's THEY'LL 'Tis",
        "a<|endoftext|>b<|ENDOFTEXT|> <|startoftext|>",
    ]
    texts += [
        "ΟΔΟΣ İstanbul é 漢字 😀 ½ \x1c\x85\xa0 </w>",
        "a" * 20_001,
        "ab" * 9999 + "!" * 999,
    ]
    texts += [
        f"a{chr(code)}B {chr(code)}1"
        for code in [*range(0x300), *range(0x2000, 0x2030)]
    ]
    for upper_bound in (0x80, 0x250, 0xD800):
        texts += [
            "".join(chr(rng.randrange(upper_bound)) for _ in range(60))
            for _ in range(150)
        ]
    return [*texts, prose(rng, 400_000), texts[3]]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_edge_case_texts_match_tokenizers_library(spark, name):
    reference = Tokenizer.from_file(tokenizer_file(name))
    tokenizer = BpeTokenizer(tokenizer_file(name))
    texts = make_edge_case_texts()
    encoded_df = create_dataframe(spark, enumerate(texts), DOCS_SCHEMA).select(
        "doc_id", tokenizer.encode("text").alias("ids")
    )
    actual = sorted(encoded_df.withColumn("decoded", tokenizer.decode("ids")).collect())
    for text, row in zip(texts, actual, strict=True):
        ids = reference.encode(text or "", add_special_tokens=False).ids
        assert (row.ids, row.decoded) == (
            ids,
            reference.decode(ids, skip_special_tokens=False),
        )
        if reference.decoder:
            assert row.decoded == (text or "")

    id_rows = [(None,), ([],), ([70, None, -1, 10**6, 170],)]
    decoded = (
        create_dataframe(spark, id_rows, "ids array<int>")
        .select(tokenizer.decode("ids"))
        .collect()
    )
    assert [row[0] for row in decoded] == ["", "", reference.decode([70, 170])]


def test_round_trip_computes_sample_digests_in_single_pass(spark, samples):
    def hash_text(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    reference = Tokenizer.from_file(tokenizer_file(queries.TOKENIZER_FILE))
    expected = []
    for doc in read_rows(samples / "sf0.01", "documents"):
        ids = reference.encode(doc["text"], add_special_tokens=False).ids
        decoded = reference.decode(ids, skip_special_tokens=False)
        expected.append(
            (
                doc["doc_id"],
                len(ids),
                hash_text(" ".join(map(str, ids))),
                hash_text(decoded),
            )
        )
    result_df = queries.bpe_round_trip(spark, str(samples / "sf0.01"))
    assert physical_plan(result_df).count("bpe_round_trip(") == 1
    assert sorted(map(tuple, result_df.collect())) == sorted(expected)
