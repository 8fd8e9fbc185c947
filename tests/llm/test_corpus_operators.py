"""The corpus operators against brute force on small texts.  All texts and
identifiers here are made up for the tests."""

from __future__ import annotations

import collections
import os
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from corpus_pipeline import keep_one_of_each_group
from rivulet.llm.anchors import repeated_runs
from rivulet.llm.benchmark_overlap import find_overlaps
from rivulet.llm.components import connected_components
from rivulet.llm.line_frequency import apply_rules
from rivulet.llm.near_duplicates import group_near_duplicates
from rivulet.llm.personal_data import find_personal_data, redacted
from rivulet.llm.quality_ranking import learn_quality, score_quality
from rivulet.llm.repeated_bytes import remove_repeated_bytes, text_bytes
from rivulet.llm.repeated_passages import remove_repeated_passages
from rivulet.llm.subword_sampling import Outcomes, decode_documents, encode_documents
from rivulet.llm.subwords import BatchMerger, PieceModel
from rivulet.llm.token_counts import count_tokens
from rivulet.llm.toxicity import learn_toxicity, score_toxicity

ODD = [None, "", " \n\t ", "one", "ab " * 300, "x" * 5_000, "é▁ 😀\x01 漢字", "same text", "same text"]


def rows(spark, texts):
    """Documents with their position as id, and an extra column with a name
    that the operators use themselves."""
    return spark.createDataFrame([(i, t, 1, "h") for i, t in enumerate(texts)], "doc_id long, text string, kept int, source string")


def varied_texts(seed: int, count: int) -> list[str]:
    """Random texts, near copies of them with some words changed, and odd ones."""
    draw = np.random.default_rng(seed)
    words = [f"w{i}" for i in range(400)]
    texts = []
    for _ in range(count):
        own = list(draw.choice(words, draw.integers(3, 150)))
        texts.append(" ".join(own))
        for _ in range(draw.integers(0, 4)):
            changed = [w if draw.random() > 0.02 else "new" for w in own]
            texts.append(" ".join(changed))
    return texts + ODD


@pytest.fixture(scope="module")
def model():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_token_counts_equal_the_tokenizer(spark, model):
    from sentencepiece import SentencePieceProcessor

    texts = [*varied_texts(1, 20), "<s>a</s> 0x12, don't", "  two  spaces \n\nlines"]
    expected = [len(x) for x in SentencePieceProcessor(model_file=model).encode([t or "" for t in texts])]
    counted = {r.doc_id: r for r in count_tokens(rows(spark, texts), model).collect()}
    assert [counted[i].n_tokens for i in range(len(texts))] == expected
    assert [counted[i].n_bytes for i in range(len(texts))] == [len((t or "").encode()) for t in texts]


def test_sampled_pieces_decode_to_the_text(spark, model):
    texts = varied_texts(2, 20)
    plain = encode_documents(rows(spark, texts), model, dropout=0)
    varied = encode_documents(rows(spark, texts), model, dropout=0.3)
    for encoded in (plain, varied):
        assert all((r.text or "") == r.decoded for r in decode_documents(encoded, model).collect())
    assert varied.agg(F.sum(F.size("piece_ids"))).first()[0] > plain.agg(F.sum(F.size("piece_ids"))).first()[0]


def test_segments_merged_together_have_the_pieces_of_each_alone(model):
    pieces, draw = PieceModel(model), np.random.default_rng(5)
    segments = [" understanding", " aaaaaaaaaaaa", "....", " a", "  ", " Straßenbahn", " w17"]
    segments = [s for s in segments * 30 if all(c in pieces.ids for c in s.replace(" ", "▁"))]
    skipped = draw.random((len(segments), 60)) < 0.3
    ids, sizes, _ = BatchMerger(pieces).encode(segments, skipped)
    alone = [pieces.encode(s, iter(row.tolist())) for s, row in zip(segments, skipped)]
    assert [part.tolist() for part in np.split(ids, np.cumsum(sizes)[:-1])] == alone


def test_kept_outcomes_take_little_memory(model):
    outcomes = Outcomes(PieceModel(model))
    full = 2 * (4 * outcomes.MOST_PIECES + 20 * outcomes.MOST)  # arrays double when they grow
    assert outcomes.keys.nbytes + outcomes.targets.nbytes + full < 64 << 20


def test_every_occurrence_of_a_word_is_sampled_anew(spark, model):
    word = " internationalization"
    encoded = encode_documents(rows(spark, [word * 2_000, word * 2_000]), model, dropout=0.1).collect()
    pieces = PieceModel(model)
    merges = pieces.encode(word)
    seen = []
    for row in encoded:
        surfaces = [pieces.surface[i] for i in row.piece_ids]
        cuts = np.flatnonzero([s.startswith(b" ") for s in surfaces])
        seen.append([tuple(x) for x in np.split(np.array(row.piece_ids), cuts[1:])])
    assert seen[0] != seen[1]
    assert len(set(seen[0])) > 20

    draw = np.random.default_rng(1)
    expected = collections.Counter(tuple(pieces.encode(word, iter(lambda: draw.random() < 0.1, None))) for _ in range(4_000))
    found = collections.Counter(seen[0] + seen[1])
    assert all(abs(found[x] - expected[x]) < 250 for x in {tuple(merges), *expected, *found})


def test_near_duplicates_equal_brute_force(spark):
    texts = varied_texts(3, 60)
    sets = []
    for text in texts:
        words = (text or "").split()
        sets.append({tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    parent = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets[:i]):
                if a and b and 100 * len(a & b) >= 75 * len(a | b):
                    parent[i] = parent[j] = min(parent[i], parent[j])
        if all(parent[p] == p for p in parent):
            break
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in group_near_duplicates(rows(spark, texts)).collect()}
    assert found == {i: (len(sets[i]), parent[i]) for i in range(len(texts))}


def test_one_of_each_group_stays_whatever_the_ids(spark):
    a, b, c, d = (" ".join(f"{x}{i}" for i in range(30)) for x in "abcd")
    texts = [(1, a), (1, b), (2, a), (None, b), (None, c), (None, c), (None, d), (3, d), (3, d)]
    kept = keep_one_of_each_group(spark, spark.createDataFrame(texts, "doc_id long, text string"), "").collect()
    assert sorted(map(tuple, kept), key=lambda r: r[1]) == [(1, a), (1, b), (None, c), (3, d)]


def test_components_of_a_long_path(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101), (7, 7)], "a long, b long")
    assert {tuple(r) for r in connected_components(edges).collect()} == {(i, 0) for i in range(1, 41)} | {(101, 100)}


def test_repeated_passages_equal_brute_force(spark):
    texts = varied_texts(4, 40)
    lists = [(t or "").split() for t in texts]
    first: dict[tuple[str, ...], int] = {}
    for i, words in enumerate(lists):
        for k in range(len(words) - 49):
            first.setdefault(tuple(words[k : k + 50]), i)
    expected = {}
    for i, words in enumerate(lists):
        gone = {k + j for k in range(len(words) - 49) if first[tuple(words[k : k + 50])] < i for j in range(50)}
        expected[i] = (len(words), len(gone), " ".join(w for k, w in enumerate(words) if k not in gone))
    found = remove_repeated_passages(rows(spark, texts)).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept) for r in found} == expected


def test_words_that_share_32_bits_of_their_hash_are_told_apart(spark):
    shared = [f"w{i}" for i in range(49)]
    found = remove_repeated_passages(rows(spark, [" ".join([*shared, word]) for word in ("n91119", "n112395")])).collect()
    assert [r.n_removed for r in found] == [0, 0]


def test_repeated_bytes_equal_brute_force(spark):
    texts = [*varied_texts(5, 30), "z" * 401, "ab" * 250 + "c" + "ab" * 250]
    data = [(t or "").encode() for t in texts]
    counts = collections.Counter(d[k : k + 400] for d in data for k in range(len(d) - 399))
    expected = {}
    for i, d in enumerate(data):
        gone = bytearray(len(d))
        for k in range(len(d) - 399):
            if counts[d[k : k + 400]] > 1:
                gone[k : k + 400] = b"\1" * 400
        expected[i] = (sum(gone), len(re.findall(b"\1+", gone)), bytes(b for b, g in zip(d, gone, strict=True) if not g))
    found = remove_repeated_bytes(rows(spark, texts)).collect()
    assert {r.doc_id: (r.n_removed, r.n_spans, bytes(r.kept)) for r in found} == expected


def test_copies_are_searched_once(spark):
    text = " ".join(f"w{i}" for i in range(200))
    source = rows(spark, [text] * 50).select("doc_id", F.xxhash64("text").alias("text_hash"), "text")
    places, contents = repeated_runs(source, text_bytes, 400, 64, within=True)
    found = contents.collect()
    assert len({r.content for r in found}) == len(found) == places.count() / 50
    assert all((r.n, r.first_id) == (50, 0) for r in found)


def test_formats_and_contexts_of_personal_data(spark):
    texts = [*ODD, "a@b.c_d@e.fg 1.2.3.4 256.1.1.1", "4111 1111 1111 1111 or +1 (202) 555-0100", "9" * 3_000]
    found = {r.doc_id: [(s.kind, s.start, s.end) for s in r.base] for r in find_personal_data(rows(spark, texts)).collect()}
    n = len(ODD)
    assert found[n] == [("email", 0, 5), ("email", 5, 12), ("ip", 13, 20)]
    assert found[n + 1] == [("card", 0, 19), ("phone", 23, 40)]
    assert not any(found[i] for i in [*range(n), n + 2])
    known = [f"please dial +1 202 555 01{i:02} now" for i in range(20)]
    more = find_personal_data(rows(spark, [*known, "please dial 202-555-0199 now"])).where("doc_id = 20")
    text = F.lit("please dial 202-555-0199 now")
    assert more.select(redacted(text, F.col("spans"))).first()[0] == "please dial <PHONE> now"


def test_numbers_in_groups_are_found_by_context(spark):
    known = [f"please dial +1 202 555 01{i:02} now" for i in range(20)]
    numbers = ["202 555 0199", "(202) 555-0199", "0171 2345678", "(0171) 234 - 5678", "202-555-0199", "12-34-5AB6", "12 34"]
    texts = [*known, *(f"please dial {n} now" for n in numbers), "please dial 202 555 0199, 4th floor", "dial " + "1 " * 20_000]
    found = {r.doc_id: [s.found for s in r.spans] for r in find_personal_data(rows(spark, texts)).collect()}
    assert [found[20 + i] for i in range(len(numbers))] == [*([n] for n in numbers[:-1]), []]
    assert found[27] == ["202 555 0199"]
    assert found[28] == [("1 " * 20_000).strip()]


def test_line_rules_equal_brute_force(spark):
    texts = [*varied_texts(6, 20), "a b c a b c\nx\nx\n\n", "# | a <b>"]
    found = apply_rules(rows(spark, texts)).select("doc_id", "measures.*", "base_failed").collect()
    for row in found:
        text = texts[row.doc_id] or ""
        words = text.split()
        windows = list(zip(words, words[1:], words[2:], strict=False))
        counts = collections.Counter(windows)
        covered = {k + j for k, w in enumerate(windows) if counts[w] > 1 for j in range(3)}
        lines = [line for line in text.split("\n") if line.strip()]
        expected = (len(words), sum(map(len, words)), len(re.findall("[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered))
        assert tuple(row)[1:6] == expected
        assert row.base_failed == (len(words) < 50 or 100 * len(covered) > 50 * len(words))


def test_lines_of_a_whole_host_deplete_documents(spark):
    notice = "all rights of this notice are reserved " * 10
    own = [" ".join(f"t{i}x{k}" for k in range(60)) for i in range(40)]
    texts = [f"{notice}\n{text[:30]}" for text in own[:30]] + own[30:]
    ruled = apply_rules(rows(spark, texts)).collect()
    assert all(r.kept == (r.doc_id >= 30) for r in ruled)


def test_frequent_lines_are_taken_out(spark):
    own = [" ".join(f"{chr(97 + i // 26)}{chr(97 + i % 26)}{k}" for k in range(60)) for i in range(40)]
    texts = [f"{text}\n\nPage {i} of this site" for i, text in enumerate(own)]
    ruled = {r.doc_id: r for r in apply_rules(rows(spark, [*texts, texts[0], None])).collect()}
    assert [ruled[i].cleaned for i in range(40)] == [f"{text}\n" for text in own]
    assert all(ruled[i].kept for i in range(40))


def test_lines_are_frequent_on_a_host_of_any_size(spark):
    notice = "all rights of this notice are reserved " * 10
    texts = [f"{notice}\nown {chr(97 + i)}" for i in range(25)] + [f"{chr(97 + i % 26)}{i}" for i in range(1_000)]
    ruled = apply_rules(rows(spark, texts)).where("doc_id < 25").collect()
    assert [(r.cleaned, r.kept) for r in ruled] == [(f"own {chr(97 + r.doc_id)}", False) for r in ruled]


def test_benchmark_windows_are_found(spark):
    item = " ".join(f"Item{k}" for k in range(15))
    documents = rows(spark, [f"before, {item.upper()[:50]} after", f"x {item}! y", "Short one here", *ODD])
    benchmark = spark.createDataFrame([(1, item), (2, "short ONE"), (3, None), (4, "")], "item_id long, text string")
    for part in (50_000_000, 1):
        found = {r.doc_id: r for r in find_overlaps(documents, benchmark, characters_per_pass=part).collect()}
        assert (found[1].overlap_hits, found[1].overlap_items) == (list(range(1, 16)), ["1"])
        assert (found[2].overlap_hits, found[2].overlap_items) == ([0, 1], ["2"])
        assert not any(found[i].overlap_hits for i in (0, *range(3, 3 + len(ODD))))


def test_classifiers_separate_held_out_documents(spark, tables01):
    documents, labels = (spark.read.parquet(f"{tables01}/{t}.parquet") for t in ("documents", "labels"))
    usable, held = F.col("doc_id") % 4 != 2, F.col("doc_id") % 4 == 2
    for label, learn, score in (("quality", learn_quality, score_quality), ("toxic", learn_toxicity, score_toxicity)):
        scored = score(documents, learn(documents, labels, usable), to="score").join(labels.where(held), "doc_id")
        assert scored.agg(F.avg(((F.col("score") >= 0.7).cast("int") == F.col(label)).cast("int"))).first()[0] > 0.9


def test_empty_tables(spark, model):
    none = rows(spark, [])
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert group_near_duplicates(none).count() == 0
    assert remove_repeated_passages(none).count() == remove_repeated_bytes(none).count() == 0
    assert find_personal_data(none).count() == count_tokens(none, model).count() == 0
    assert apply_rules(none).count() == 0
    assert score_quality(rows(spark, ODD), learn_quality(none, labels, F.lit(True))).where("quality_score < 0.7").count() == 0
    assert score_toxicity(rows(spark, ODD), learn_toxicity(none, labels, F.lit(True))).where("toxicity_score >= 0.7").count() == 0
