"""Corpus operators against plain Python versions, on small texts made up for the tests."""

from __future__ import annotations

import collections
import math
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from clickwise.llm import bpe, katz, mixing, quality, repeats, similar_sets, site_lines, suffixes, text_stats, wordhash

WORD = re.compile(r"[^\x20\x09-\x0d]+")
LOWER = str.maketrans({chr(i): chr(i + 32) for i in range(65, 91)})


def _texts() -> list[str | None]:
    rng = random.Random(5)
    vocabulary = ["word", "Éa", "the", "漢字", "x", "of,", "B2", "and", "'s", "😀"]
    some = lambda n: "".join(rng.choice(vocabulary) + rng.choice([" ", "  ", "\n", "\t"]) for _ in range(n))
    long = some(300)
    edited = long.replace("the ", "THE ", 1)
    return [
        None, "", " \n\t", "a", "a b", "A B", long, long, edited, "start " + long[:900], long[400:] + some(40),
        "w " * 70, "a" * 450, "ab" * 220, some(25), long[:700] + "\x0b\x00" + long[700:], "a\n\na\nb\n", some(2000),
    ]


@pytest.fixture(scope="module")
def docs():
    return dict(enumerate(_texts()))


@pytest.fixture(scope="module", params=[1, 4])
def frame(spark, docs, request):
    rows = [(i, text, "en", f"s{i % 3}" if i % 5 else None, "clash") for i, text in docs.items()]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, note string").repartition(request.param)


@pytest.fixture(scope="module")
def empty(frame):
    return frame.limit(0)


def test_repeated_word_runs_go_but_the_first(frame, docs, empty):
    seen, expected = set(), {}
    for i in sorted(docs):
        words, gone = WORD.findall(docs[i] or ""), set()
        for at in range(len(words) - 19):
            run = tuple(words[at : at + 20])
            gone |= set(range(at, at + 20)) if run in seen else set()
            seen.add(run)
        expected[i] = (len(words), len(gone), " ".join(w for at, w in enumerate(words) if at not in gone).encode())
    assert {r[0]: (r[1], r[2], bytes(r[3])) for r in repeats.remove_repeats(frame).collect()} == expected
    assert repeats.remove_repeats(empty).collect() == []


def test_repeated_word_runs_do_not_depend_on_the_number_of_buckets(frame, monkeypatch):
    expected = sorted(repeats.remove_repeats(frame).collect())
    monkeypatch.setattr(repeats, "BUCKET_BYTES", 500)
    assert sorted(repeats.remove_repeats(frame).collect()) == expected


def test_more_buckets_find_no_more_rows():
    rng = random.Random(3)
    text = " ".join(str(rng.random()) for _ in range(400))
    found = []
    for buckets in (1, 7, 150):
        rows = []
        for i in range(2):  # two slices with one text each
            [texts] = wordhash.slices(pa.array([text]))
            rows += repeats._probes(texts, np.array([i]), 20, buckets)
        groups = [pa.Table.from_pylist([r for r in rows if r["bucket"] == b], schema=repeats._PROBE_TYPES) for b in range(buckets)]
        found.append(sum(len(repeats._find_hits(group, buckets)) for group in groups))
    assert found[0] == found[1] == found[2] > 0


def test_equal_rows_and_null_ids_are_defined(spark):
    text = " ".join("abcdefghijklmnopqrstuvwxyz")
    rows = spark.createDataFrame([(1, text), (1, text), (None, text), (None, None)], "doc_id long, text string")
    removed = [(r.doc_id, r.n_removed) for r in repeats.remove_repeats(rows).collect()]
    assert sorted(removed, key=str) == [(1, 0), (1, 0), (None, 0), (None, 26)]
    groups = {(r.doc_id, r.component_id) for r in similar_sets.similar_groups(rows).collect()}
    assert groups == {(1, 1), (None, None)}


@pytest.mark.parametrize("keep_first", [True, False])
def test_repeated_bytes_go(frame, docs, empty, keep_first):
    data = {i: (text or "").encode() for i, text in docs.items()}
    places = collections.defaultdict(list)
    for i in sorted(data):
        for at in range(len(data[i]) - 199):
            places[data[i][at : at + 200]].append((i, at))
    gone = collections.defaultdict(set)
    for found in places.values():
        for i, at in found[1:] if keep_first else found if len(found) > 1 else ():
            gone[i] |= set(range(at, at + 200))
    expected = {i: (len(d), len(gone[i]), bytes(b for at, b in enumerate(d) if at not in gone[i])) for i, d in data.items()}
    rows = suffixes.remove_repeated_bytes(frame, keep_first=keep_first).collect()
    assert {r.doc_id: (r.n_bytes, r.n_removed, bytes(r.kept)) for r in rows} == expected
    assert suffixes.remove_repeated_bytes(empty).collect() == []


@pytest.mark.parametrize(("words", "percent"), [(3, 90), (5, 80)])
def test_similar_texts_share_a_group(frame, docs, empty, words, percent):
    sets = {}
    for i, text in docs.items():
        found = WORD.findall((text or "").translate(LOWER))
        sets[i] = {tuple(found[at : at + words]) for at in range(max(1, len(found) - words + 1))} if found else set()
    group = {i: i for i in docs}
    for a in docs:
        for b in docs:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    found = similar_sets.similar_groups(frame, words=words, percent=percent).collect()
    assert {r[0]: (r[1], r[2]) for r in found} == {i: (len(sets[i]), group[i]) for i in docs}
    assert similar_sets.similar_groups(empty).collect() == []


def test_links_of_random_sets():
    rng = np.random.default_rng(2)
    for _ in range(60):
        base = [rng.integers(0, 2**63, rng.integers(5, 50)).astype(np.uint64) for _ in range(2)]
        sets = [np.unique(b[rng.random(len(b)) > rng.choice([0, 0.04])]) for b in base for _ in range(8)]
        sets = [s for s in sets if len(s)]
        same = lambda a, b: 100 * len(np.intersect1d(a, b)) >= 90 * len(np.union1d(a, b))
        expected = {(i, j) for i in range(len(sets)) for j in range(i + 1, len(sets)) if same(sets[i], sets[j])}
        assert set(zip(*(x.tolist() for x in similar_sets.links(sets, 90)), strict=True)) == expected


def test_bpe_ids_offsets_and_round_trip(frame, docs, empty):
    import tiktoken

    ranks = bpe.read_ranks()
    plain = tiktoken.Encoding("plain", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=bpe.parse_ranks(ranks), special_tokens={})
    rows = bpe.decode(bpe.encode(frame, ranks, offsets=True), ranks).collect()
    assert len(rows) == len(docs)
    for row in rows:
        text = docs[row.doc_id] or ""
        assert row.ids == plain.encode_ordinary(text)
        assert bytes(row.decoded) == text.encode()
        assert row.starts == plain.decode_with_offsets(row.ids)[1]
    assert bpe.encode(empty, ranks).collect() == []


def test_counts_of_texts(frame, docs):
    for row in text_stats.with_counts(frame).collect():
        text = docs[row.doc_id] or ""
        words = WORD.findall(text)
        windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
        times = collections.Counter(windows)
        repeated = {i + k for i, w in enumerate(windows) if times[w] > 1 for k in range(5)}
        lines = [line for line in text.split("\n") if WORD.search(line)]
        expected = (len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(repeated))
        assert (row.n_words, row.word_chars, row.n_dup_lines, row.n_repeat_words) == expected


def test_outliers_of_a_group_go_and_its_bulk_stays(spark):
    rng = random.Random(1)
    word = lambda: "".join(rng.choice("abcdefghij") for _ in range(rng.randint(2, 8)))
    rows = [(i, " ".join(word() for _ in range(60)), "en", "a") for i in range(200)]
    rows += [(1000 + i, " ".join(word() + "%%%" for _ in range(60)), "en", "a") for i in range(10)]
    rows += [(2000, "too short", None, None), (2001, None, "en", "a")]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    kept = {r.doc_id for r in quality.judge(df, quality.fit(df)).where("kept").collect()}
    assert kept == set(range(200))
    assert quality.judge(df.limit(0), quality.fit(df.limit(0))).collect() == []


def test_small_groups_are_judged_by_their_language_or_all_texts(spark):
    # texts made up for the test
    rng = random.Random(2)
    word = lambda: "".join(rng.choice("abcdefghij") for _ in range(rng.randint(2, 8)))
    plain, odd = (lambda: " ".join(word() for _ in range(60))), (lambda: " ".join(word() + "%%%" for _ in range(60)))
    rows = [(i, plain(), "en", f"s{i % 20}") for i in range(200)] + [(300, plain(), "de", "s1"), (301, plain(), None, None)]
    rows += [(1000, odd(), "en", "s1"), (1001, odd(), "de", "s1"), (1002, odd(), None, None)]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    for some in (df, df.where("doc_id % 10 = 0 OR doc_id > 200")):  # the second has no large language either
        judged = quality.judge(some, quality.fit(some)).collect()
        assert {r.doc_id for r in judged if not r.kept} == {1000, 1001, 1002}


def test_mix_meets_targets(frame, docs, empty):
    mixed = mixing.mix(frame, block_words=16)
    rows = mixed.documents.collect()
    assert {r.key: r.size for r in rows} == {i: len(WORD.findall(text or "")) for i, text in docs.items()}
    taken = collections.Counter()
    for row in rows:
        assert 0 <= row.taken <= 3 * row.size
        taken[row.source] += row.taken
    for row in rows:
        assert abs(taken[row.source] - row.target) <= 1
    assert mixed.schedule.agg(F.sum("words")).first()[0] == sum(taken.values())
    assert mixing.mix(empty).documents.collect() == []


def test_lines_of_many_pages_of_a_site_go(spark):
    rows = [(i, "a" if i < 40 else None, f"menu\ntext {i}\n\nmenu ") for i in range(60)] + [(60, "b", "menu"), (61, "a", None)]
    df = spark.createDataFrame(rows, "page_id long, host string, text string")
    result = {r.page_id: (r.text, r.lines_dropped) for r in site_lines.drop_boilerplate(df, "host").collect()}
    assert result[0] == ("text 0\n", 2)
    assert result[50] == (rows[50][2], 0)
    assert result[60] == ("menu", 0)
    assert result[61] == (None, 0)
    assert site_lines.drop_boilerplate(df.limit(0), "host").collect() == []


def test_copies_of_a_page_keep_their_lines(spark):
    # pages made up for the test
    rows = [(i, "a", "menu\nthe same\ntext") for i in range(30)] + [(100 + i, "a", f"menu\ntext {i}") for i in range(20)]
    df = spark.createDataFrame(rows, "page_id long, host string, text string")
    result = {r.page_id: r.text for r in site_lines.drop_boilerplate(df, "host").collect()}
    assert result == {i: text.removeprefix("menu\n") for i, _, text in rows}


@pytest.mark.parametrize("most", [2, 6, 40])
def test_pair_probabilities_of_a_context_sum_to_one(most):
    rng = np.random.default_rng(1)
    context, own = np.repeat(np.arange(30), 50), rng.dirichlet(np.ones(50))
    counts = rng.integers(0, most, 1500) * rng.integers(0, 2, 1500)
    counts[:50], counts[50:100] = 0, [*[9] * 20, *[0] * 30]  # nothing seen; nothing to discount
    left = katz.discounts(katz.count_of_counts(counts))
    logs, needs, rare = katz.pair_terms(context, counts, np.tile(own, 30))
    chance = 10 ** katz.finish_terms(logs, needs, rare[context[needs == 0]], left)
    assert np.allclose(np.bincount(context, weights=chance), 1)


def test_answers_on_pairs_are_small_and_whole():
    rng = np.random.default_rng(2)
    context, own = np.repeat(np.arange(400), 50), np.tile(rng.dirichlet(np.ones(50)), 400)
    counts = rng.geometric(0.7, 20_000) - (rng.random((400, 1)) < 0.1).repeat(50)
    sums = katz.context_sums(context, counts, own)
    answer = katz._pack_answer(context, counts, sums)
    assert sum(len(pa.compress(part, "lz4", asbytes=True)) for part in answer.values()) < 2 * len(counts)
    back, kept = katz._read_answer(context, answer)
    assert (back == counts).all()
    logs, needs, rare = katz.pair_terms(context, counts, own)
    again = katz.pair_terms(context, back, own, kept)
    assert np.allclose(again[0], logs) and (again[1] == needs).all()
    assert (again[2][context[needs == 0]] == rare[context[needs == 0]]).all()


def test_discounts_rise_with_the_count():
    for found in ([900, 300, 140, 80, 50, 36], [900, 300, 10, 80, 5, 36], [1, 0, 0, 0, 0, 0], [3, 3, 3, 3, 3, 3], [0] * 6):
        left = katz.discounts(np.array(found))
        assert np.all(np.diff([0, *left, 1]) > 0)
    once = (2 * 300 / 900 - 6 * 36 / 900) / (1 - 6 * 36 / 900)
    assert math.isclose(katz.discounts(np.array([900, 300, 140, 80, 50, 36]))[0], once)


def _pair_model(tokens: dict[int, list], learned: list[int]) -> dict[int, float]:
    """Plain scores of a backoff model of word pairs, word by word."""
    single = collections.Counter(w for i in learned for w in tokens[i])
    pairs = collections.Counter(p for i in learned for p in zip(["<start>", *tokens[i]], tokens[i]))
    space = sum(single.values()) + len(single) + 1
    found = [sum(c == r for c in pairs.values()) for r in range(1, 7)]
    left = dict(enumerate(katz.discounts(np.array(found)), 1))
    own = lambda w: (single[w] + 1) / space

    def chance(first, second) -> float:
        after = {w: c for (f, w), c in pairs.items() if f == first}
        if not after:
            return own(second)
        kept = {w: c * left.get(c, 1) for w, c in after.items()}
        total = sum(after.values()) + all(c > 5 for c in after.values())
        if second in after:
            return kept[second] / total
        return (1 - sum(kept.values()) / total) / (1 - sum(map(own, after))) * own(second)

    return {i: sum(math.log10(chance(a, b)) for a, b in zip(["<start>", *found], found)) for i, found in tokens.items()}


@pytest.mark.parametrize("size", [300, 16_000_000])
def test_pair_scores_do_not_depend_on_the_number_of_partitions(frame, docs, monkeypatch, size):
    monkeypatch.setattr(katz, "PARTITION_BYTES", size)
    tokens = {i: [*WORD.findall((text or "").translate(LOWER)), None] for i, text in docs.items()}
    expected = _pair_model(tokens, [i for i in docs if i % 4])
    for row in katz.score_texts(frame, F.col("doc_id") % 4 != 0).collect():
        assert math.isclose(row.score, expected[row.doc_id], rel_tol=1e-5), row.doc_id


def test_single_word_scores(frame, docs, empty):
    tokens = {i: [*WORD.findall((text or "").translate(LOWER)), None] for i, text in docs.items()}
    count = collections.Counter(w for i, found in tokens.items() if i % 4 for w in found)
    space = sum(count.values()) + len(count) + 1
    for row in katz.score_texts(frame, F.col("doc_id") % 4 != 0).collect():
        found = tokens[row.doc_id]
        assert (row.held_out, row.n_tokens) == (row.doc_id % 4 == 0, len(found))
        assert row.n_known == sum(count[w] > 0 for w in found)
        assert math.isclose(row.base_score, sum(math.log10((count[w] + 1) / space) for w in found), rel_tol=1e-9)
        assert row.score < 0
    assert katz.score_texts(empty, F.lit(True)).collect() == []


def test_map_of_keys_keeps_every_row_that_has_one(spark):
    rows = spark.range(5000).selectExpr("if(id = 7, null, id - 100) AS id", "cast(id AS string) AS text")
    keys = rows.where("id % 10 = 0").select(F.col("id").alias("node"))
    kept = similar_sets._likely(rows, "id", keys)
    assert kept.columns == ["id", "text"]
    assert kept.where("id % 10 = 0").count() == keys.count()
    assert kept.count() < keys.count() + 5
    assert similar_sets._likely(rows, "id", keys.limit(0)).count() == 0


def test_slices_take_half_the_room_of_their_hashes_and_sets():
    rng = np.random.default_rng(5)
    numbers = (7 << 33) + np.sort(rng.integers(0, 10_000, 8_000))
    slices = rng.integers(0, 1 << 62, 8_000).astype(np.uint64)
    packed = similar_sets._pack(numbers, slices)
    assert sum(len(pa.compress(part, "lz4", asbytes=True)) for part in packed) < 8 * len(slices)
    back = similar_sets._unpack(*packed)
    assert (back[0] == numbers).all() and (back[1] == slices % np.uint64(1 << 40)).all()


def test_one_of_each_group_of_equal_sets_sends_its_slices(spark):
    rows = [(i, i, 5, i % 40 if i < 80 else i, [i]) for i in range(200)] + [(None, 200, 5, 3, [0]), (201, 201, 0, 0, [])]
    sets = spark.createDataFrame(rows, "id long, number long, n long, whole long, slices array<long>")
    known = sets.where("id IS NOT NULL AND n > 0")
    equal = known.groupBy("n", "whole").agg(F.min(F.struct("id", "number")).alias("first"), F.count("*").alias("times"))
    found = similar_sets._one_of_each(sets, equal).collect()
    assert sorted(r.number for r in found) == [*range(40), *range(80, 200)]
