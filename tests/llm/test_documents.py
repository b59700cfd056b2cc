"""Operators on documents against brute force or the libraries, odd rows included."""

import os
import random
import re
import tracemalloc
from collections import Counter
from hashlib import sha256
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor, sentencepiece_model_pb2
from tokenizers import Tokenizer

import corpus_pipeline
from learnlytics.llm import cotraining, line_rules, mixing, near_duplicates, piece_spans, prefix_fingerprints, token_archive
from learnlytics.session import BATCH_CONF, fresh_dir

ODD = [None, "", " ", "\n\n", "a", "a\r\nb\tc", "é 日本 \U0001f600  x ", "same text here", "same text here", "  lead\n \n  tail  ", "x▁y <s> </s>"]


def words(n, seed):
    draw = random.Random(seed)
    return [f"w{draw.randrange(5000)}" for _ in range(n)]


def test_fingerprints_follow_the_order_of_documents(spark, docs):
    texts = [*ODD, " ".join(words(3000, 1)), " ".join(words(40, 2))]
    found = {r.doc_id: r for r in prefix_fingerprints.fingerprints(docs(texts)).collect()}
    for i, text in enumerate(texts):
        text, following = text or "", texts[(i + 1) % len(texts)] or ""
        half = len(text) // 2
        edited = text[: len(text) - half] + following[:half]
        row = found[i]
        assert (row.n_chars, row.edited_sha256) == (len(text), sha256(edited.encode()).hexdigest())
        assert (row.fingerprint == row.edited_fingerprint) == (text == edited) == (row.near_edited == 1)
    assert found[7].near_next == 1 and 0.4 < found[11].near_edited < 0.6
    assert prefix_fingerprints.fingerprints(docs([])).count() == 0
    assert [r.near_next for r in prefix_fingerprints.fingerprints(docs(["only"])).collect()] == [1.0]


def test_likeness_counts_what_is_equal_between_differences():
    powers = prefix_fingerprints.Powers()
    mark = lambda found: prefix_fingerprints.PrefixHashes(" ".join(found), powers).fingerprint()
    base = words(600, 9)
    edited = [*base[:5], "changed", *base[6:300], *base[302:-5], "another", *base[-4:]]
    assert 0.75 < prefix_fingerprints.likeness(mark(base), mark(edited)) < 1
    part = ["other", *base[4:200], "end"]  # a third, cut into shorter spans
    assert 0.15 < prefix_fingerprints.likeness(mark(base), mark(part)) < 0.34
    assert prefix_fingerprints.likeness(mark(base), mark(words(600, 10))) < 0.05
    assert 0.9 < prefix_fingerprints.likeness(mark(["a" * 100]), mark(["a" * 99])) < 1


def test_prefix_hashes_answer_span_questions():
    powers = prefix_fingerprints.Powers()
    one, other = "xxabcdefgh", "abcdefgzz"
    a, b = (prefix_fingerprints.PrefixHashes(text, powers) for text in (one, other))
    for i in range(len(one)):
        for j in range(len(other)):
            assert a.common_extension(i, b, j) == len(os.path.commonprefix([one[i:], other[j:]]))


def test_near_duplicates_equal_brute_force(spark, docs):
    base = words(120, 3)
    texts = [*ODD, "a b c", "A  B\nC", "a b c d e f"]
    for i in range(70):  # near copies with up to eight changed words, around the threshold
        copy = list(base)
        for at in random.Random(i).sample(range(len(copy)), i % 9):
            copy[at] = f"new{i}"
        texts.append(" ".join(copy))
    texts += [" ".join(base), " ".join(words(60, 4) + base[:30]), " ".join(base[:30] + words(60, 5))]
    sets = []
    for text in texts:
        found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(found[i : i + 5]) for i in range(max(1, len(found) - 4))} if found else set())
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 80 * len(a | b) and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    found = near_duplicates.near_duplicates(docs(texts)).collect()
    assert sorted((r.doc_id, r.n_shingles, r.component_id) for r in found) == [(i, len(s), group[i]) for i, s in enumerate(sets)]
    assert near_duplicates.near_duplicates(docs([])).count() == 0


def test_measures_equal_a_plain_count(spark, docs):
    cycle = "one two three four five six "
    texts = [*ODD, cycle * 4, "# $%\n# $%\n&|<>\n \n", cycle + "x " + cycle + "y one two three four five", " ".join(words(20, 6))]
    found = {r.doc_id: r for r in line_rules.judge_documents(docs(texts)).collect()}
    for i, text in enumerate(texts):
        text = text or ""
        split = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(split[k : k + 5]) for k in range(len(split) - 4)]
        often = Counter(windows)
        repeated = {k + d for k, window in enumerate(windows) if often[window] > 1 for d in range(5)}
        lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        row = found[i]
        expected = len(split), sum(map(len, split)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == expected
        assert row.base_failed == (len(split) < 10 or 100 * len(repeated) > 20 * len(split))
    assert found[len(texts) - 1].kept


def test_shared_lines_deplete_but_copies_do_not(spark, docs):
    notice = "all rights are reserved by the owners of this site for ever and ever"
    letters = str.maketrans("0123456789", "abcdefghij")  # lines that differ only in digits count as equal
    filled = [f"{notice}\n" + " ".join(words(3, i)).translate(letters) for i in range(20)]
    article = "\n".join(" ".join(words(12, 100 + i)) for i in range(5)).translate(letters)
    copies = [article] * 20 + [article + f"\nedition {i} of this" for i in range(20)]
    found = {r.doc_id: r.kept for r in line_rules.judge_documents(docs(filled + copies)).collect()}
    assert not any(found[i] for i in range(20)) and all(found[i] for i in range(20, 60))


def letters(n, seed):
    """Made-up words without digits: lines that differ only in digits count as equal."""
    return " ".join(words(n, seed)).translate(str.maketrans("0123456789", "abcdefghij"))


def test_notices_of_several_lines_deplete(spark, docs):
    menu = "\n".join(letters(7, 500 + i) for i in range(3))
    found = line_rules.judge_documents(docs([f"{menu}\n{letters(6, i)}" for i in range(20)])).collect()
    assert all(r.n_boilerplate == 21 and not r.kept for r in found)


def test_repeated_lines_and_lines_of_copied_texts_deplete(spark, docs):
    licence = letters(14, 600)
    twice = [f"{licence}\n{letters(8, 50 + i)}\n{licence}" for i in range(20)]
    text = letters(300, 700).split()
    copies = []  # of one text with the licence, each with a changed word
    for i in range(60):
        edited = [*text[: 5 * i], f"changed{i}", *text[5 * i + 1 :]]
        copies.append("\n".join([licence, *(" ".join(edited[k : k + 30]) for k in range(0, 300, 30))]))
    found = {r.doc_id: r for r in line_rules.judge_documents(docs(twice + copies)).collect()}
    assert all(found[i].n_boilerplate == 28 and not found[i].kept for i in range(20))
    assert all(found[i].n_boilerplate == 14 and found[i].kept for i in range(20, 80))


def test_mix_comes_near_its_targets(spark, docs):
    long = [" ".join(["w"] * (5 + i * 7 % 90)) for i in range(120)]
    some = docs(long, "a").union(docs(long[:20], "b", 200)).union(docs(long[:60], None, 400)).union(docs(ODD, "c", 600))
    found = mixing.mix_sources(some).collect()
    again = mixing.mix_sources(some.repartition(3)).collect()
    assert sorted(map(str, found)) == sorted(map(str, again)) and len(found) == 211
    total = sum(r["size"] for r in found)
    for source, weight in (("a", 1), ("b", 2), ("c", 3), (None, 1)):
        rows = [r for r in found if r.source == source]
        assert sum(r["size"] for r in rows) == rows[0].source_size
        assert all(0 <= r.copies <= 3 for r in rows)
        taken = sum(r["size"] * r.copies for r in rows)
        assert abs(taken - rows[0].target) <= 5
        if source in ("b", "c"):  # full: three times all they have
            assert rows[0].target == 3 * rows[0].source_size
    assert abs(sum({r.source: r.target for r in found}.values()) - total) < 1e-6
    assert mixing.mix_sources(docs([])).count() == 0 and mixing.mix_sources(docs(["", None])).count() == 2


def test_token_archive_returns_what_was_written(spark, docs):
    texts = [*ODD, *(" ".join(words(30, i)) for i in range(300)), " ".join(words(5000, 7))]
    path, json = fresh_dir(spark, "tokens"), token_archive.read_tokenizer()
    token_archive.write_tokens(docs(texts).repartition(4), path, json, 2)
    plain, start = Tokenizer.from_str(json), 0
    found = sorted(token_archive.token_checksums(spark, path).collect())
    for i, text in enumerate(texts):
        ids = [*plain.encode(text or "", add_special_tokens=False).ids, 2]
        assert tuple(found[i]) == (i, start, len(ids), crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)
    one = token_archive.read_tokens(spark, path, [20]).collect()
    assert [r.ids for r in one] == [[*plain.encode(texts[20], add_special_tokens=False).ids, 2]]
    empty = fresh_dir(spark, "tokens")
    token_archive.write_tokens(docs([]), empty, json, 2)
    assert token_archive.token_checksums(spark, empty).count() == 0


def test_recurring_parts_are_encoded_once_and_as_the_library_does(monkeypatch):
    json = token_archive.read_tokenizer()
    encoder, plain = token_archive.Encoder(json), Tokenizer.from_str(json)
    plain.encode_special_tokens = True
    marks = ["a", "the", " ", "  ", "\n", "\t", "\x1c", "\x85", "\xa0", "'s", "'", "’", "12", "²", "é", "×", "ɐ", "文", "😀", ".", "!?", "<|endoftext|>"]
    draw = random.Random(5)
    for text in [*ODD, *("".join(draw.choices(marks, k=12)) for _ in range(3000))]:
        assert encoder.ids(text, 2).tolist() == [*plain.encode(text or "", add_special_tokens=False).ids, 2]
    merged = []
    merge = encoder.known.merge
    monkeypatch.setattr(encoder.known, "merge", lambda part: merged.append(part) or merge(part))
    monkeypatch.setattr(encoder.known, "MOST", 4)
    encoder.known.clear()
    for _ in range(2):
        encoder.ids("so long and so long " * 50)
    assert sorted(merged) == ["so", "Ġ", "Ġand", "Ġlong", "Ġso"]


def test_pieces_equal_the_library(spark, docs):
    model = piece_spans.read_model()
    library = SentencePieceProcessor(model_proto=model)
    texts = [*ODD, " ".join(words(200, 8))]
    found = {r.doc_id: r for r in piece_spans.encode_documents(docs(texts), model).collect()}
    for i, text in enumerate(texts):
        text, row = text or "", found[i]
        assert row.ids == library.encode(text, add_eos=True)
        assert row.starts[0] == 0 and row.starts[1:] == row.ends[:-1] and row.ends[-1] == len(text.encode())
    digests = {r.doc_id: r for r in piece_spans.encoding_digests(docs(texts), model).collect()}
    assert all(r.decoded_sha256 == sha256(library.decode(found[i].ids).encode()).hexdigest() for i, r in digests.items())


def test_character_map_equals_the_library():
    rules = SentencePieceNormalizer(rule_name="nmt_nfkc", remove_extra_whitespaces=False, add_dummy_prefix=False, escape_whitespaces=False)
    proto = sentencepiece_model_pb2.ModelProto.FromString(rules.serialized_model_proto())
    mapped = piece_spans.CharacterMap(proto.normalizer_spec.precompiled_charsmap)
    for text in ["ﬁne ① Ｆｕｌｌ ｶﾞ Å ½ …", "a　b​ ­", *filter(None, ODD)]:
        chunks = list(mapped.chunks(text.encode()))
        assert b"".join(value for _, _, value in chunks).decode() == rules.normalize(text)
        assert [start for start, _, _ in chunks] == [0, *(end for _, end, _ in chunks)][: len(chunks)]


def test_classifier_holds_on_documents_it_has_not_seen(spark, docs):
    good = [" ".join(words(60, i)).capitalize() + "." for i in range(150)]
    bad = [" ".join(w.upper() + "!!" for w in words(40, 1000 + i)) for i in range(150)]  # made-up junk
    some = docs(good + bad + ODD)
    labels = spark.createDataFrame([(i, int(i < 150)) for i in range(300) if i % 3], "doc_id bigint, quality int")
    found = {r.doc_id: r.kept for r in cotraining.quality_scores(some, labels).collect()}
    unseen = [i for i in range(300) if i % 3 == 0]
    assert len(found) == 311 and np.mean([found[i] == (i < 150) for i in unseen]) > 0.95
    kept = cotraining.accepted_documents(some, labels)
    assert kept.columns == some.columns and kept.count() == sum(found.values())
    assert all(r.kept for r in cotraining.quality_scores(some, labels.limit(0)).collect())


def test_packed_features_come_back_unchanged():
    for features in (cotraining.content_features, lambda text: cotraining.page_features(text, "en", None)):
        rows = [features(text or "") for text in [*ODD, "", " ".join(words(3000, 5))]]
        column = pa.chunked_array([pa.array([cotraining.packed(row) for row in rows], pa.binary())])
        assert np.array_equal(cotraining.unpacked(column, len(rows[0])), rows)


def test_fitting_holds_the_features_once():
    rng = np.random.default_rng(1)
    rows = rng.random((1000, cotraining.CONTENT), np.float32)
    y = rng.integers(0, 2, len(rows)).astype(float)
    tracemalloc.start()
    cotraining.fit_view(rows, y, steps=2)
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert most < rows.nbytes / 4


def test_stages_send_texts_to_python_in_small_batches(spark, docs):
    some = docs(["x" * 10_000]).select(F.explode(F.array_repeat("text", 3000)).alias("text")).coalesce(1)

    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([batch.nbytes])], ["size"])

    try:
        corpus_pipeline.token_ids(spark, docs([]), "")
        found = [row.size for row in some.mapInArrow(sizes, "size bigint").collect()]
    finally:
        spark.conf.unset(BATCH_CONF)
    assert sum(found) >= 30_000_000 and max(found) < 6_000_000


def test_views_teach_each_other_about_a_source_without_labels(spark, docs, monkeypatch):
    def plain(i):
        return " ".join(words(50, i))

    def bad(i):  # made-up junk that only its letters give away
        return plain(i).replace("w", "v")

    # what is known of a page tells little: one source has mostly good documents, one mostly bad ones
    quality = [int((i % 5 > 0) == (i < 400)) for i in range(800)]
    texts = [plain(i) if good else bad(i) for i, good in enumerate(quality)]
    labels = spark.createDataFrame(list(enumerate(quality)), "doc_id bigint, quality int")
    rare = docs([bad(1000 + i) for i in range(41)], "rare", 1000)
    some = docs(texts[:400], "mostly good").union(docs(texts[400:], "mostly bad", 400)).union(rare)
    found = {}
    for rounds in (0, 3):
        monkeypatch.setattr(cotraining, "ROUNDS", rounds)
        found[rounds] = {r.doc_id: r.page_score for r in cotraining.quality_scores(some, labels).collect()}[1040]
    assert found[3] < found[0] - 0.1  # the content view has seen that this source is bad


def test_filters_of_a_corpus_keep_rows_whole(spark, docs):
    """Missing and repeated ids, repeated rows, a very long text and columns with the operators' names."""
    texts = [letters(60, i) for i in range(80)]
    some = docs([*texts, letters(200_000, 99), "", None], "a").union(docs(texts[:3], "b"))
    unnamed = some.limit(5).withColumn("doc_id", F.lit(None).cast("bigint"))
    some = some.union(unnamed).union(some.where("doc_id = 7")).withColumns({"copies": F.lit(1), "quality": F.lit("q"), "row": F.lit(2), "total": F.lit(3)})
    labels = spark.createDataFrame([(i, 1) for i in range(9)], "doc_id bigint, quality int")
    whole = Counter(map(str, some.collect()))
    both = labels.union(spark.createDataFrame([(81, 0)], labels.schema))
    for kept in (cotraining.accepted_documents(some, labels), cotraining.accepted_documents(some, both), line_rules.good_documents(some), mixing.mixed_documents(some)):
        assert kept.columns == some.columns and set(map(str, kept.collect())) <= set(whole)
    assert Counter(map(str, cotraining.accepted_documents(some, labels).collect())) == whole
    good = line_rules.good_documents(some).collect()
    assert all(row.text for row in good) and sum(row.doc_id is None for row in good) == 5
    once = near_duplicates.one_of_each_group(some)
    assert once.columns == some.columns and once.where("doc_id = 7").count() == 1
    copies = Counter(map(str, mixing.mixed_documents(some).collect()))
    assert any("doc_id=None" in row for row in copies) and all(n <= 3 * whole[row] for row, n in copies.items())
    empty = some.limit(0)
    for stage in (line_rules.good_documents, mixing.mixed_documents, near_duplicates.one_of_each_group):
        assert stage(empty).count() == 0
