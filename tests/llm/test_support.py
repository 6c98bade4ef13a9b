import json
from collections import Counter
from cProfile import Profile
from pathlib import Path
from pstats import Stats
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import greatest, lit
from tokenizers import Tokenizer

from tests.llm import brute_force
from tests.llm.builders import EDGE_CASE_TEXTS, prose, table
from tickloom.llm.support.components import components
from tickloom.llm.support.fragments import FragmentCache
from tickloom.llm.support.texts import NON_SPACE, TextBuffer, shingles
from tickloom.llm.support.tiles import TILE_COLUMNS, assign_tiles
from tickloom.llm.support.tokenization import TextEncoder, resolve_tokenizer_path
from tickloom.session import overridden

EDGE_CASE_TEXT_STRATEGY = st.sampled_from(
    [*" \n\t\r\x1c\x85\xa0 　.,!'\"(|1aZsé́Σ\x01\x02", "'ll", "the"]
)


def split_rows(values, lengths):
    return [row.tolist() for row in np.split(values, np.cumsum(lengths)[:-1])]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_cached_token_ids_match_reference_tokenizer(name):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(name))
    encoder = TextEncoder(tokenizer.to_str())

    def assert_matches_reference(texts):
        expected = [
            [*tokenizer.encode(text, add_special_tokens=False).ids, 5] for text in texts
        ]
        assert (
            split_rows(*encoder.encode([text.encode() for text in texts], 5))
            == expected
        )

    assert_matches_reference(
        [text or "" for text in EDGE_CASE_TEXTS] + [prose(Random(1), 5000)]
    )
    texts_strategy = st.lists(
        st.lists(EDGE_CASE_TEXT_STRATEGY, max_size=20).map("".join) | st.text(),
        min_size=1,
    )
    settings(max_examples=300)(given(texts_strategy)(assert_matches_reference))()


def test_plain_words_use_fast_path_and_case_insensitive_cache(monkeypatch):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path("word_bpe_49k.json"))
    encoder = TextEncoder(tokenizer.to_str())
    first = " big-house größe, été! слово 3.14"
    second = "\nBig-HOUSE Größe,\néTé! слово\n3.14"
    monkeypatch.setattr(
        encoder, "_encode_whole", lambda _: pytest.fail("took the slow steps")
    )
    assert encoder.encode([first.encode()], 1)[0].tolist() == [
        *tokenizer.encode(first).ids,
        1,
    ]
    monkeypatch.setattr(
        encoder._cache, "_encode", lambda _: pytest.fail("encoded a word again")
    )
    assert encoder.encode([second.encode()], 1)[0].tolist() == [
        *tokenizer.encode(second).ids,
        1,
    ]


@pytest.mark.parametrize("added", [[], ["[Mask]"], ["ous"], ["X-1"]])
def test_fast_paths_preserve_ids_for_accents_contractions_and_added_tokens(added):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path("word_bpe_49k.json"))
    tokenizer.add_special_tokens(added)
    # Synthetic texts whose token IDs depend on case or on the surrounding characters.
    texts = "J\u030c j\u030c <|ENDOFTEXT|> A<|endoftext|>B IT'S [Mask] [mask] X-1 x-1".split()
    texts += ["House HOUSE", "ΟΔΟΣ οδος", "\u1100\u1161\u11a8", "\u212a'\u017f"]
    texts += [
        f"{char} A{char}{char}b 1{char}. -{char}" for char in map(chr, range(0x900))
    ]
    actual = TextEncoder(tokenizer.to_str()).encode(
        [text.encode() for text in texts], 1
    )
    assert split_rows(*actual) == [[*tokenizer.encode(text).ids, 1] for text in texts]


def test_uncached_words_are_encoded_without_per_token_calls():
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path("word_bpe_49k.json"))
    rng = Random(5)
    encoder = TextEncoder(tokenizer.to_str())
    # Synthetic words, nearly all unique.
    text = " ".join("".join(rng.choices("etaoinshré", k=12)) for _ in range(5000))
    with Profile() as profile:
        ids, _ = encoder.encode([text.encode()], 1)
    assert ids.tolist() == [*tokenizer.encode(text).ids, 1]
    assert Stats(profile).total_calls < 2 * 5000 < len(ids)


@pytest.mark.parametrize(
    "change", [{"end_of_word_suffix": None}, {"ignore_merges": True}]
)
def test_model_without_word_batching_support_matches_reference(change):
    config = json.loads(Path(resolve_tokenizer_path("word_bpe_49k.json")).read_text())
    config["model"] |= change
    text = "in to the sun set, 12 times"
    config_json = json.dumps(config)
    ids, _ = TextEncoder(config_json).encode([text.encode()], 1)
    assert ids.tolist() == [*Tokenizer.from_str(config_json).encode(text).ids, 1]


def test_context_dependent_tokenizer_falls_back_to_full_text_encoding():
    config = json.loads(Path(resolve_tokenizer_path("byte_bpe_50k.json")).read_text())
    config["pre_tokenizer"]["add_prefix_space"] = True
    text = "one,two\nthree"
    config_json = json.dumps(config)
    ids, _ = TextEncoder(config_json).encode([text.encode()], 0)
    assert ids.tolist() == [*Tokenizer.from_str(config_json).encode(text).ids, 0]


def test_small_cache_stays_correct_across_evictions_and_resets():
    def encode_as_bytes(fragments):
        return np.frombuffer(b"".join(fragments), np.uint8), np.array(
            [*map(len, fragments)]
        )

    cache = FragmentCache(encode_as_bytes, 256, slot_bits=6)
    rng = Random(2)
    for _ in range(200):
        values = [
            bytes(rng.choices(b"\0a ", [9, 1, 1], k=rng.randrange(60))) for _ in "abc"
        ]
        buffer = TextBuffer(values)
        assert split_rows(*cache.encode(buffer, buffer.data == 32)) == [
            *map(list, values)
        ]


def test_frequent_words_stay_cached_under_eviction_pressure():
    miss_counts = Counter()

    def encode_as_bytes(fragments):
        miss_counts.update(fragments)
        return np.frombuffer(b"".join(fragments), np.uint8), np.array(
            [*map(len, fragments)]
        )

    cache = FragmentCache(encode_as_bytes, 256, slot_bits=10)
    frequent_words = [b" the", b" of", b" and", b" to"]
    for batch in range(300):
        value = b"".join(
            [
                *frequent_words,
                *(b" rare%d-%d" % (batch, word_index) for word_index in range(20)),
            ]
        )
        buffer = TextBuffer([value])
        assert split_rows(*cache.encode(buffer, buffer.data == 32)) == [list(value)]
    assert sum(miss_counts[word] for word in frequent_words) <= 2 * len(frequent_words)


@given(
    st.lists(st.text("ab \n", max_size=14), min_size=1, max_size=6), st.integers(1, 4)
)
def test_shingle_hashes_preserve_pairwise_overlap_counts(texts, shingle_size):
    word_hashes = TextBuffer([text.encode() for text in texts]).word_hashes(NON_SPACE)
    actual = [set(row) for row in split_rows(*shingles(*word_hashes, shingle_size))]
    expected = [brute_force.shingle_set(text, shingle_size) for text in texts]
    overlaps = [
        [len(left & right) for left in sets for right in sets]
        for sets in (actual, expected)
    ]
    assert overlaps[0] == overlaps[1]


def test_connected_components_of_chain_and_star_across_partitions(spark):
    chain = Random(3).sample(range(-50, 50), 100)
    edges = [
        *zip(chain, chain[1:]),
        *((999, leaf) for leaf in range(200, 500)),
        (7, 7),
        (600, 600),
    ]
    with overridden(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        edges_df = table(spark, edges, "a long, b long").select("a", "b").repartition(4)
        actual = components(edges_df, task_edges=50).collect()
    component_ids = brute_force.find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert sorted(actual) == sorted(
        item for item in component_ids.items() if item[0] != item[1]
    )


def test_tiles_split_skewed_key_and_join_each_pair_once(spark):
    df = spark.range(300).select("id", greatest("id", lit(199)).alias("key"))
    left_df, right_df = assign_tiles(df, df, ["key"], ["id"], tile_rows=50)
    pairs = left_df.join(
        right_df.withColumnRenamed("id", "other"), ["key", *TILE_COLUMNS]
    ).toPandas()
    assert len(pairs) == len(pairs.drop_duplicates(["id", "other"])) == 200 * 200 + 100
    assert pairs.groupby(["key", *TILE_COLUMNS]).size().max() < 80 * 80
