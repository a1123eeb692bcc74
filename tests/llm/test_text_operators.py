"""Operators on texts: odd rows, brute force, round trips and held-out accuracy.

All texts, addresses, numbers and keys below are made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random
import time
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from bizlytics.llm import jobs
from bizlytics.llm.html_text import main_text
from bizlytics.llm.lm_score import lm_scores
from bizlytics.llm.near_copies import near_copies
from bizlytics.llm.packing import best_fit_runs, pack, token_pieces
from bizlytics.llm.pii import SecretModel, listed, personal_spans, redacted
from bizlytics.llm.rules import text_statistics
from bizlytics.llm.word_bpe import encoded
from conftest import data_dir

VOCABULARIES = os.environ["TOKENIZER_DIR"]
RANKS = os.path.join(VOCABULARIES, "byte_bpe_50k.tiktoken")
WORDS = "river stone cloud amber field lantern copper meadow signal harbor quiet thread marble winter".split()


def prose(seed: int, size: int) -> list[str]:
    rng = random.Random(seed)
    return [rng.choice(WORDS) + str(rng.randrange(400)) for _ in range(size)]


ODD = [None, "", " \n\t ", "a", "one two\none two", "x" * 300_000, "café 中文 \U0001F600 <|endoftext|> b",
       "tab\tand\r\nline"]


@pytest.fixture(scope="module")
def odd(spark):
    """Odd texts, a repeated row, a null id, and an extra column named like a result."""
    rows = [(i, text, "score") for i, text in enumerate(ODD)] + [(3, "a", "score"), (None, "no id", "score")]
    return spark.createDataFrame(rows, "doc_id long, text string, score string")


def test_quality_of_held_out_documents(spark):
    labels = spark.read.parquet(data_dir("sf0.01") + "/labels.parquet")
    found = jobs.quality(spark, data_dir("sf0.01")).join(labels, "doc_id").where("held_out").collect()
    bad = [r["predicted"] for r in found if r["quality"] == 0]
    good = [r["predicted"] for r in found if r["quality"] == 1]
    assert np.mean(good) >= 0.97 and np.mean(bad) <= 0.15


def test_language_of_held_out_documents(spark):
    docs = spark.read.parquet(data_dir("sf0.01") + "/documents.parquet").select("doc_id", "lang")
    found = jobs.languages(spark, data_dir("sf0.01")).join(docs, "doc_id").where("held_out and lang is not null")
    assert found.select(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] >= 0.95


def test_a_rare_language_is_learnt(spark):
    from bizlytics.llm.language import fit_language, predicted_language

    # about a dozen documents, those that a sample by hash over all languages takes last
    rare = F.xxhash64(F.col("doc_id").cast("string"), F.lit("sample")) > 2**63 - 2**51
    docs = spark.range(99_000).withColumnRenamed("id", "doc_id").select(
        "doc_id", F.when(rare, "xx").otherwise("en").alias("lang"),
        F.when(rare, F.concat(F.lit("zuqo vyxa kwizu "), "doc_id")).otherwise(F.concat(F.lit("the old river "), "doc_id")).alias("text"))
    found = predicted_language(fit_language(docs))["lang_pred"]
    assert {r[0] for r in docs.where("lang = 'xx'").select(found).collect()} == {"xx"}
    assert {r[0] for r in docs.where("doc_id < 7").select(found).collect()} == {"en"}


def test_scores_of_odd_texts_and_without_training_rows(spark, odd):
    from bizlytics.llm.crf_quality import fit_quality, quality_score
    from bizlytics.llm.language import fit_language, predicted_language
    from bizlytics.llm.rules import fit_rules, rule_verdict

    none = spark.createDataFrame([], "doc_id long, quality int")
    quality, forest = fit_quality(odd, none), fit_rules(odd, none)
    language = fit_language(odd.withColumn("lang", F.lit(None).cast("string")))
    rows = odd.select("doc_id", "text", quality_score(quality).alias("q"), predicted_language(language).alias("l"),
                      rule_verdict(forest).alias("r")).collect()
    assert len(rows) == len(ODD) + 2
    for row in rows:
        printable = bool(row["text"] and row["text"].strip())
        assert row["q"] == (pytest.approx(0.5) if printable else 0)
        assert (row["l"]["lang_pred"], row["r"]["base_failed"], row["r"]["kept"]) == ("und", True, False)
    assert odd.limit(0).select(quality_score(quality)).count() == 0


def test_rules_learn_from_every_labelled_document(spark):
    from bizlytics.llm.rules import fit_rules, rule_verdict

    # made-up texts; the bad ones are those that a sample by hash takes last
    bad = F.xxhash64(F.col("doc_id").cast("string"), F.lit("sample")) > 2**63 - 2**58
    words = F.transform(F.sequence(F.lit(1), F.lit(60)), lambda i: F.concat(F.lit("meadow"), i, F.when(bad, "#$%").otherwise("")))
    docs = spark.range(9000).withColumnRenamed("id", "doc_id").select(
        "doc_id", F.array_join(words, " ").alias("text"), (~bad).cast("int").alias("quality"))
    verdict = rule_verdict(fit_rules(docs.drop("quality"), docs.drop("text")))["kept"]
    found = {tuple(r) for r in docs.select("quality", verdict).distinct().collect()}
    assert found == {(0, False), (1, True)}


def test_rule_statistics_by_hand():
    # the window a b c occurs twice, so six of eight words are repeated; one line repeats
    assert text_statistics("a b c x a b c y") == (8, 8, 0, 0, 6)
    assert text_statistics("a a a a") == (4, 4, 0, 0, 4)
    assert text_statistics("#x <b>\n#x <b>\n\n\n") == (4, 10, 6, 1, 0)
    assert text_statistics(None) == (0, 0, 0, 0, 0)


def test_word_table_equals_the_library_on_whole_texts(odd):
    from tokenizers import Tokenizer

    path = os.path.join(VOCABULARIES, "word_bpe_49k.json")
    coder = Tokenizer.from_file(path)
    rows = encoded(odd, path).collect()
    texts = dict(enumerate(ODD)) | {None: "no id"}
    assert len(rows) == len(ODD) + 2
    for row in rows:
        ids = coder.encode(texts[row["doc_id"]] or "", add_special_tokens=False).ids
        assert (row["n_tokens"], row["ids"]) == (len(ids), " ".join(map(str, ids)))
        assert row["decoded"] == coder.decode(ids, skip_special_tokens=False)


def test_pieces_equal_the_library_and_fill_sequences_without_gaps(odd):
    from tokenizers import Tokenizer

    coder = Tokenizer.from_file(os.path.join(VOCABULARIES, "byte_bpe_50k.json"))
    pieces = token_pieces(odd, RANKS)
    by_doc: dict = {}
    for row in pieces.orderBy("piece").collect():
        by_doc.setdefault(row["id"], []).append(row)
        assert zlib.crc32(row["ids"]) == row["ids_crc32"]
    for number, text in enumerate(ODD):
        if number != 3:  # the repeated row
            found = np.frombuffer(b"".join(r["ids"] for r in by_doc[number]), "<u4").tolist()
            assert found == coder.encode(text or "", add_special_tokens=False).ids + [2]
            assert [r["start"] for r in by_doc[number][1:]] == list(np.cumsum([r["length"] for r in by_doc[number]])[:-1])
    packed = pack(pieces.drop("ids")).orderBy("sequence_id", "offset").collect()
    assert len(packed) == pieces.count()
    filled: dict = {}
    for row in packed:
        assert row["offset"] == filled.get(row["sequence_id"], 0)
        filled[row["sequence_id"]] = row["offset"] + row["length"]
    assert max(filled.values()) <= 1024 and len(filled) == -(-sum(r["length"] for r in packed) // 1024)
    assert pack(pieces.drop("ids").limit(0)).count() == 0


def test_runs_place_pieces_as_best_fit_decreasing_does():
    rng = random.Random(4)
    for _ in range(30):
        counts = {size: rng.randrange(1, 9) for size in rng.sample(range(1, 101), 20)}
        gaps: list[int] = []
        for size in sorted(counts, reverse=True):
            for _ in range(counts[size]):
                fits = [g for g in gaps if g >= size]
                if fits:
                    gaps.remove(min(fits))
                gaps.append((min(fits) if fits else 100) - size)
        runs = best_fit_runs(counts, 100)
        sequences = {first + i // each for _, low, high, first, each, _ in runs for i in range(high - low)}
        assert len(sequences) == len(gaps)
        assert sum(high - low for _, low, high, *_ in runs) == sum(counts.values())


def test_near_copies_against_brute_force(spark):
    texts = {}
    for group in range(12):
        base = prose(group, 120 + 40 * group)
        for copy in range(6):
            words = list(base)
            for at in random.Random(100 * group + copy).sample(range(len(words)), copy * len(words) // 120):
                words[at] = "changed"
            texts[group * 10 + copy] = " ".join(words)
    texts |= {900: texts[0], 901: None, 902: "", 903: "too short", 904: "too short", 905: " ".join(prose(99, 90))}
    sets = {i: {tuple(w[j:j + 5]) for j in range(max(len(w) - 4, 1))} for i, t in texts.items() if (w := (t or "").split())}
    group = {i: i for i in texts}
    for a in sets:
        for b in sets:
            if a < b and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    docs = spark.createDataFrame([*texts.items(), (905, texts[905]), (None, "x")], "doc_id long, text string")
    found = {r["doc_id"]: (r["group_id"], r["kept"]) for r in near_copies(docs).collect()}
    assert found == {i: (g, g == i) for i, g in group.items()}
    assert near_copies(docs.limit(0)).count() == 0


def test_texts_that_share_an_id_are_told_apart(spark):
    one, other = prose(11, 200), prose(12, 200)
    near = lambda words: " ".join(words[:100] + ["changed"] + words[101:])
    rows = [(5, " ".join(one)), (5, " ".join(other)), (5, " ".join(other)), (7, near(one)), (8, near(other)), (9, "x y z")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = near_copies(docs).collect()
    assert sorted((r["doc_id"], r["group_id"]) for r in found) == [(5, 5), (5, 5), (7, 5), (8, 5), (9, 9)]
    assert sorted(r["doc_id"] for r in found if r["kept"]) == [5, 5, 9]
    left = corpus_pipeline.keep_one_copy(spark, docs, "")
    assert left.columns == docs.columns and sorted(map(tuple, left.collect())) == sorted({rows[0], rows[1], rows[5]})


def test_near_copies_of_a_reordered_text_are_no_copies(spark):
    words = prose(5, 200)
    docs = spark.createDataFrame([(1, " ".join(words)), (2, " ".join(words[100:] + words[:100]))], "doc_id long, text string")
    assert near_copies(docs).where("kept").count() == 2


def test_near_copies_are_found_behind_reordered_texts(spark):
    # the reordered texts look most alike to both copies, but only the copies are alike in order
    blocks = [prose(20 + i, 60) for i in range(10)]
    turned = lambda i: sum(blocks[i:] + blocks[:i], [])
    copy = turned(0)
    for at in range(9, 600, 67):
        copy[at] = "changed"
    texts = [turned(0), copy, *map(turned, range(1, 10))]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    found = {r["doc_id"]: r["group_id"] for r in near_copies(docs).collect()}
    assert found[1] == 0


def test_near_copies_may_repeat_a_passage_more_often(spark):
    words, line = prose(6, 150), prose(7, 12)
    docs = spark.createDataFrame([(1, " ".join(words + line)), (2, " ".join(words + line * 40))], "doc_id long, text string")
    assert near_copies(docs).where("kept").count() == 1


def test_scores_favour_texts_like_the_target(spark, odd):
    docs = spark.createDataFrame([(i, " ".join(prose(i, 80)) if i % 2 else "0 1 " * 80) for i in range(20)],
                                 "doc_id long, text string")
    scores = {r["doc_id"]: r["score"] for r in lm_scores(docs, docs.where("doc_id % 4 = 1"), RANKS).collect()}
    assert max(scores[i] for i in range(1, 20, 2)) < min(scores[i] for i in range(0, 20, 2))
    assert lm_scores(odd, odd.where("doc_id = 4"), RANKS).where("score is not null").count() == len(ODD) + 2
    assert {r["score"] for r in lm_scores(odd, odd.limit(0), RANKS).collect()} == {0.0}


def test_personal_data_by_hand(spark):
    text = ("é ann.b@mail.example.org, 10.0.0.255 and 10.0.0.256; 4111 1111-1111 1111 not 4111111111111112, "
            "call +1 (405) 555-0100.")
    docs = spark.createDataFrame([(text,), (None,), ("",), ("plain words",)], "text string")
    spans = personal_spans(SecretModel(None, 0.0))
    first, *rest = docs.select(listed(spans, ["email", "ip", "card", "phone"]), redacted(F.col("text"), spans)).collect()
    places = [(kind, text.index(hit), text.index(hit) + len(hit)) for kind, hit in (
        ("email", "ann.b@mail.example.org"), ("ip", "10.0.0.255"), ("card", "4111 1111-1111 1111"),
        ("phone", "+1 (405) 555-0100"))]
    assert first[0] == ",".join(f"{kind}:{a}:{b}" for kind, a, b in places)
    assert first[1] == "é [EMAIL], [IP] and 10.0.0.256; [CARD] not 4111111111111112, call [PHONE]."
    assert [tuple(r) for r in rest] == [("", None), ("", ""), ("", "plain words")]


def test_secrets_are_found_and_dates_left_alone(spark):
    from bizlytics.llm.pii import fit_secrets

    secret = lambda i: hashlib.sha1(str(i).encode()).hexdigest()
    docs = spark.createDataFrame([(f'set token = "{secret(i)}" on 2021-03-{i % 28 + 1:02d}T10 part number-of-item-{i}',)
                                  for i in range(200)], "text string")
    found = docs.select(listed(personal_spans(fit_secrets(docs)), ["secret"])).distinct().collect()
    assert [r[0] for r in found] == ["secret:13:53"]


def test_numbers_side_by_side_are_found(spark):
    from bizlytics.llm.pii import fit_secrets

    # made-up numbers: valid cards, cards with one digit changed, and telephone numbers
    def card(i: int, change: int = 0) -> str:
        body = f"4{i * 7919 % 10**14:014d}"
        doubled = [int(c) * (2 if at % 2 == 0 else 1) for at, c in enumerate(body)]
        full = body + str((-sum(d // 10 + d % 10 for d in doubled) + change) % 10)
        return " ".join(full[at:at + 4] for at in range(0, 16, 4))

    learn = [f"card {card(i)}, part {card(i, 1)}, tel +44 20 7946 {i:04d}, id +1 {i % 7}" for i in range(300)]
    docs = spark.createDataFrame([(t,) for t in learn], "text string")
    text = f"x {card(901)} {card(902)} {card(903, 1)}; +44 20 7946 0958 10.20.30.40 end"
    spans = personal_spans(fit_secrets(docs))
    found = spark.createDataFrame([(text,)], "text string").select(
        listed(spans, ["ip", "card", "phone"]), redacted(F.col("text"), spans)).first()
    assert found[0] == "ip:80:91,card:2:21,card:22:41,phone:63:79"
    assert found[1] == f"x [CARD] [CARD] {card(903, 1)}; [PHONE] [IP] end"


def test_text_with_very_many_numbers_takes_seconds(spark):
    text = " ".join(f"{i} 10.1.{i % 250}.7, a{i}@example.org" for i in range(100_000))
    docs = spark.createDataFrame([(text,)], "text string")
    spans = personal_spans(SecretModel(None, 0.0))
    started = time.monotonic()
    found = docs.select(F.size(spans["ip"]), F.size(spans["email"]), F.length(redacted(F.col("text"), spans))).first()
    assert tuple(found) == (100_000, 100_000, len(" ".join(f"{i} [IP], [EMAIL]" for i in range(100_000))))
    assert time.monotonic() - started < 90


def test_rare_secrets_are_learnt_among_many_numbers(spark):
    from bizlytics.llm.pii import fit_secrets

    # made-up keys and part numbers
    texts = [" ".join(str(10**12 + 7919 * (300 * i + j)) for j in range(300)) for i in range(400)]
    keys = [hashlib.sha1(str(i).encode()).hexdigest() for i in range(12)]
    docs = spark.createDataFrame([(t,) for t in texts + [f"the token is {k}" for k in keys]], "text string")
    found = docs.select(listed(personal_spans(fit_secrets(docs)), ["secret"]).alias("s")).where("s <> ''").collect()
    assert [r[0] for r in found] == ["secret:13:53"] * 12


def test_secrets_are_learnt_from_every_candidate(spark):
    from bizlytics.llm.pii import fit_secrets

    # made-up keys of two forms; those of the second form come last in the order of their hashes
    digest = F.translate(F.sha1(F.col("id").cast("string")), "45678", "abcde")
    digests = spark.range(6000).select(digest.alias("hit"))
    late = spark.range(40_000).select(F.concat(F.lit("AKIA7"), F.upper(F.substring(digest, 1, 15))).alias("hit")) \
        .where(F.xxhash64("hit") > 2**63 - 2**58)
    parts = spark.range(6000).select(F.concat(F.lit("number-of-item-"), "id").alias("hit"))
    docs = digests.union(late).union(parts).select(F.concat(F.lit("see "), "hit").alias("text"))
    accepted = listed(personal_spans(fit_secrets(docs)), ["secret"]) != ""
    found = docs.select(F.col("text").startswith("see number").alias("harmless"), accepted.alias("accepted")).distinct()
    assert {tuple(r) for r in found.collect()} == {(True, False), (False, True)}


def test_page_in_a_container_named_after_its_surroundings():
    for name in ("content has-sidebar", "post comments-open"):
        page = (f"<body><nav>Home</nav><div class='{name}'><h2>Title</h2><p>One, two, three, four.</p><p>More, of, it.</p>"
                "<div class=sidebar><p>Also read</p></div></div>")
        assert main_text(page) == "Title\n\nOne, two, three, four.\n\nMore, of, it."
    page = "<body><article><p>Short.</p></article><div class=comments><p>long, long, long, long reply</p></div>"
    assert main_text(page) == "Short."


def test_comments_and_notices_stay_out_however_long():
    long = "<p>long, long, long, long reply that goes on and on</p>" * 60
    article = "<h2>Title</h2><p>Short, first.</p><p>Short, second.</p>"
    expected = "Title\n\nShort, first.\n\nShort, second."
    for name in ("comments", "cookie-notice", "sidebar", "widget newsletter"):
        assert main_text(f"<body><div>{article}</div><div class='{name}'>{long}</div>") == expected
        assert main_text(f"<body><div class=has-{name}>{article}<div class='{name}'>{long}</div></div>") == expected
    # the heading, or an article element, shows which marked element holds the article
    page = f"<body><div class=sidebar-layout><h1>Title</h1>{article[14:]}<div class=comments>{long}</div></div>"
    assert main_text(page) == expected
    page = (f"<body><div class=sidebar-layout><article>{article}</article>"
            f"<div class=comments><article class=comment>{long}</article></div></div>")
    assert main_text(page) == expected


def test_deeply_nested_page_takes_time_in_proportion():
    for tag in ("div", "font", "a"):
        started = time.process_time()
        assert main_text(f"<{tag}>x, y" * 60_000)[:4] == "x, y"
        assert time.process_time() - started < 20


def test_page_text_by_hand():
    page = ("<html><body><nav><a href=/>Home</a></nav><header><h1>Site</h1></header><div class='cookie-notice'>We, use, "
            "cookies</div><div id=main-text><h2>T &amp; U</h2><p>Hello <a href=x>there</a>,\n big  world<p>Second<br>line"
            "<ul><li>one<li>two</ul></div><section class=comments><p>nice, very, nice, indeed</section>"
            "<form>mail</form><footer>&copy; x</footer>")
    assert main_text(page) == "T & U\n\nHello there, big world\n\nSecond line\n\none\n\ntwo"
    assert [main_text(t) for t in (None, "", "<p></p>", "a &lt; b", "<p>open <b>bold")] == ["", "", "", "a < b", "open bold"]


def test_pipeline_keeps_good_documents_and_one_of_each_copy(spark):
    folder = data_dir("sf0.01")
    docs = spark.read.parquet(folder + "/documents.parquet")
    labels = spark.read.parquet(folder + "/labels.parquet")
    good = corpus_pipeline.keep_good(spark, docs, folder)
    assert good.columns == docs.columns
    assert good.join(labels, "doc_id").where("quality = 1").count() >= 0.97 * docs.join(labels, "doc_id").where("quality = 1").count()
    single = corpus_pipeline.keep_one_copy(spark, docs, folder)
    assert single.columns == docs.columns and single.select("text").distinct().count() == single.count()
    clean = corpus_pipeline.redact(spark, docs, folder)
    assert clean.columns == docs.columns and clean.where("text like '%@%.example.%'").count() == 0
    packed = corpus_pipeline.run(spark, folder)
    assert packed.groupBy("sequence_id").agg(F.sum("length").alias("n")).where("n > 1024").count() == 0
