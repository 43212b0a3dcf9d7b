"""Each corpus operator against a plain version, on small rows with nulls, empty
and long texts, ties, repeated rows and columns whose names clash."""

import hashlib
import math
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from stockflow.llm import byte_bpe, curve_packing, line_dedup, ngram_model, order_minhash
from stockflow.llm import quality_rules, quotations, shingle_join, transducer, url_equivalence, weak_quality
from stockflow.llm.components import connected_components
from stockflow.session import scratch_dir

COLUMNS = "doc_id long, text string, key string, n_words int, row string"
WORDS = [a + b for a in ("ka", "lo", "mi", "ter", "su") for b in ("n", "ra", "to", "ve", "li", "dos")]


def prose(rng, n):
    return " ".join(rng.choice(WORDS) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(5)
    long = prose(rng, 30000)
    base = prose(rng, 200).split()
    texts = [None, "", "  \n\t", "One", "same line\n" * 3, long, "ÀÉ ß\n日本 x", "# * $ % & | < > " * 20, "the END\n\n the end "]
    texts += [f"{prose(rng, 60)}\nShared  footer\n{prose(rng, 40)}" for _ in range(12)]
    for i in range(8):  # near copies
        copy = list(base)
        copy[i * 20] = f"edit{i}"
        texts.append(" ".join(copy))
    table = [(i, t, "k", 7, "r") for i, t in enumerate(texts)]
    return [*table, table[10], (None, "no id", "k", 7, "r")]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, COLUMNS).repartition(3)


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], COLUMNS)


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_repeated_lines_keep_their_first_occurrence(docs, no_docs, rows):
    got = line_dedup.drop_repeated_lines(docs, 10)
    assert got.columns == docs.columns and line_dedup.drop_repeated_lines(no_docs).count() == 0
    kept = {r.doc_id: r.text for r in got.collect()}
    footers = [i for i, t in kept.items() if "Shared  footer" in (t or "")]
    assert footers == [9]
    assert kept[5] == rows[5][1] and kept[0] is None and kept[4] == rows[4][1]


def test_long_lines_stay_in_one_document_only(spark):
    rng = random.Random(8)
    long, short = prose(rng, 50), prose(rng, 49)
    texts = [f"{prose(rng, 20)}\n {long}\n{short}", f"{long}\n{short}\n{prose(rng, 20)}", f"{long}", f"{short}"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(2)
    got = {r.doc_id: r.text for r in corpus_pipeline.drop_repeated_lines(spark, docs, "").collect()}
    assert got == {0: texts[0], 1: texts[1].removeprefix(f"{long}\n"), 3: short}
    assert {r.doc_id: r.text for r in line_dedup.drop_repeated_lines(docs).collect()} == dict(enumerate(texts))


def test_quality_measures_and_order_of_rules(docs, no_docs, rows):
    got = quality_rules.judge(docs)
    texts = {i: t for i, t, *_ in rows}
    for r in got.collect():
        w = words(texts[r.row.doc_id])
        windows = Counter(zip(w, w[1:], w[2:]))
        covered = {j + k for j in range(len(w) - 2) if windows[tuple(w[j : j + 3])] > 1 for k in range(3)}
        assert (r.n_words, r.word_chars, r.n_repeat_words) == (len(w), sum(map(len, w)), len(covered))
        assert r.base_failed == (len(w) < 50 or 2 * len(covered) > len(w))
    good = quality_rules.keep_good_documents(docs)
    assert good.columns == docs.columns and {9, 22} <= {r.doc_id for r in good.collect()} and quality_rules.judge(no_docs).count() == 0


def test_clean_documents_of_any_length_stay_in_the_pipeline(spark):
    texts = [(1, "A short note about pumps."), (2, ""), (3, None), (4, "# $ % & # $ % & short")]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    assert {r.doc_id for r in corpus_pipeline.apply_quality_rules(spark, docs, "").collect()} == {1}
    assert quality_rules.keep_good_documents(docs).count() == 0


def test_the_whole_pipeline(spark, docs, no_docs, tmp_path):
    columns = "doc_id long, text string, lang string, source string, n_chars long"
    for name, table in (("some", docs.selectExpr("doc_id", "text", "'en' lang", "'web' source", "length(text) n_chars")), ("none", spark.createDataFrame([], columns))):
        table.write.parquet(str(tmp_path / name / "documents.parquet"))
    pieces = corpus_pipeline.run(spark, str(tmp_path / "some"))
    kept = {r.doc_id for r in pieces.select("doc_id").distinct().collect()}
    assert 9 in kept and len(kept & set(range(21, 29))) == 1 and not kept & {0, 1, 2, 7}
    assert corpus_pipeline.run(spark, str(tmp_path / "none")).count() == 0


def test_few_distinct_words_are_rejected_at_any_length(spark):
    rng = random.Random(4)
    some, many = ([a + b for a in WORDS[:n] for b in WORDS] for n in (4, 30))  # 120 and 900 words
    texts = [" ".join(rng.choice(vocabulary) for _ in range(n)) for vocabulary in (some, many) for n in (1999, 2000, 2200, 5000)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: (r.base_failed, r.kept) for r in quality_rules.judge(docs).select("row.doc_id", "base_failed", "kept").collect()}
    assert got == {i: (False, i > 3) for i in range(8)}


def test_near_duplicates_match_all_pairs(docs, no_docs, rows):
    sets = {}
    for i, text, *_ in rows:
        w = words((text or "").lower())
        sets[i] = set(zip(*[w[k:] for k in range(5)])) if len(w) >= 5 else {tuple(w)} - {()}
    group = {i: i for i in sets if i is not None}
    for _ in sets:
        for a in group:
            for b in group:
                if sets[a] and 4 * len(sets[a] & sets[b]) >= 3 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    got = shingle_join.near_duplicate_groups(docs).where("doc_id is not null").collect()
    assert {r.doc_id: r.component_id for r in got} == group and len(got) == len(rows) - 1
    assert all(r.n_shingles == len(sets[r.doc_id]) for r in got)
    assert shingle_join.near_duplicate_groups(no_docs).count() == 0
    assert shingle_join.keep_one_of_each_group(docs).where("doc_id > 21").count() == 0


def test_components_of_chains_and_hubs(spark):
    edges = [(i, i + 1) for i in range(100, 140)] + [(7, i) for i in range(200, 260)] + [(3, 3), (None, 4)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {**{i: 100 for i in range(100, 141)}, **{i: 7 for i in [7, *range(200, 260)]}}


def test_language_model_adds_up_to_one(spark, docs, no_docs, rows):
    folder = scratch_dir(spark, "test-bigrams")
    scorer = ngram_model.Scorer(ngram_model.train(docs, folder))
    seen = sorted({w.lower() for _, t, *_ in rows for w in words(t) if w.isascii()} | {w for _, t, *_ in rows for w in words(t) if not w.isascii()})
    text = "".join(f"{w}\n" for w in [f"karan {w}" for w in seen] + ["karan unseen"]).encode()
    lines = np.cumsum([0, *map(len, text.splitlines(True))])
    tokens, first = ngram_model.tokens(np.frombuffer(text, np.uint8), lines)
    logs, _ = scorer.log10(tokens, first)
    ending, at = ngram_model.tokens(np.frombuffer(b"karan", np.uint8), np.array([0, 5]))
    total = (10 ** logs[first[:-1] + 1]).sum() + 10 ** scorer.log10(ending, at)[0][1]
    assert total == pytest.approx(1, abs=0.02)
    scored = docs.selectExpr("*", "false held_out")
    assert ngram_model.score(scored, scorer.model).where("score > base_score").count() > len(rows) / 2
    empty = ngram_model.train(no_docs, scratch_dir(spark, "test-bigrams"))
    assert all(math.isfinite(r.score) for r in ngram_model.score(scored, empty).collect())


def test_language_model_reads_two_words_back(spark):
    texts = [(i, f"{a} then {b}", False) for i, (a, b) in enumerate([("red", "stop"), ("green", "go")] * 20)]
    scorer = ngram_model.Scorer(ngram_model.train(spark.createDataFrame(texts, "doc_id long, text string, held_out boolean"), scratch_dir(spark, "test-trigrams")))
    logs = {t: scorer.log10(*ngram_model.tokens(np.frombuffer(t.encode(), np.uint8), np.array([0, len(t)])))[0][2] for t in ("red then stop", "red then go")}
    assert logs["red then stop"] > logs["red then go"] + 0.5


def test_language_model_is_small_and_spreads_frequent_words(spark, docs):
    rows = docs.selectExpr("*", "doc_id % 3 = 0 held_out")
    scores = []
    for shard_tokens in (ngram_model.SHARD_TOKENS, 400):
        folder = scratch_dir(spark, "test-shards")
        model = ngram_model.train(rows.where("not held_out"), folder, shard_tokens)
        scores.append(sorted((r.doc_id or -1, r.n_tokens, r.score) for r in ngram_model.score(rows, model).collect()))
        place = folder.removeprefix("file:")
        assert sum(os.path.getsize(f"{place}/{name}") for name in os.listdir(place)) < 4 * model.tokens + 20_000
    assert len(model.split) and model.pieces.max() > 1
    assert [s[:2] for s in scores[0]] == [s[:2] for s in scores[1]]
    assert [s[2] for s in scores[0]] == pytest.approx([s[2] for s in scores[1]], rel=1e-9)


def test_classifier_agrees_with_held_out_labels(spark, data_root):
    base = f"{data_root}/sf0.01"
    labels = {r.doc_id: r.quality for r in spark.read.parquet(f"{base}/labels.parquet").collect()}
    judged = [(r.kept, labels[r.doc_id]) for r in weak_quality.quality_report(spark, base).collect() if r.doc_id in labels]
    assert sum(kept == bool(good) for kept, good in judged) >= 0.97 * len(judged)


def test_classifier_keeps_columns(docs, no_docs):
    assert weak_quality.keep_good_documents(docs).columns == docs.columns
    assert weak_quality.keep_good_documents(no_docs).count() == 0


def test_packing_holds_each_token_once(docs, no_docs, rows):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    pieces = curve_packing.pack_along_curve(docs, path, 128).where("doc_id is not null and doc_id != 10").collect()
    texts = {}
    for p in sorted(pieces, key=lambda p: (p.doc_id, p.start)):
        assert p.start == len(texts.get(p.doc_id, [])) and p.offset + p.length <= 128
        texts.setdefault(p.doc_id, []).extend(np.frombuffer(p.ids, "<u4"))
    for i, text, *_ in rows[:10]:
        assert texts[i] == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
    assert curve_packing.pack_along_curve(no_docs, path).count() == 0


def test_hilbert_neighbours_touch():
    cells = np.array([(x, y, z) for x in range(8) for y in range(8) for z in range(8)])
    keys = curve_packing.hilbert_keys(cells, 3)
    assert sorted(keys) == list(range(512))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def test_transducer_ranks_words():
    listed = sorted({w.encode() for w in WORDS} | {b"ka", "né".encode()})
    automaton = transducer.compile_words(listed)
    assert transducer.ranks(automaton, listed).tolist() == list(range(len(listed)))
    assert transducer.ranks(automaton, [b"k", b"kanx", b"", b"zz"]).tolist() == [-1] * 4
    assert transducer.ranks(transducer.compile_words([]), [b"a", b""]).tolist() == [-1, -1]
    assert len(automaton["finals"]) < sum(map(len, listed)) / 2  # endings are shared


def test_byte_bpe_equals_the_tokenizer(spark, docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    lexicon = byte_bpe.build_lexicon(docs, path, scratch_dir(spark, "test-lexicon"))
    encoder, rng = byte_bpe.Encoder(path, lexicon), random.Random(2)
    parts = ["a", "the", " ", "  ", "\n", "\t", "'", "'s", "'re", "'ll", "'S", "!", "12", "é", "　", "\x1c", "日本", "😀", "<|endoftext|>", "²"]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randint(0, 20))) for _ in range(3000)] + ["a" * 3000]
    for text, ids in zip(texts, encoder.encode(texts)):
        assert list(ids) == tokenizer.encode(text, add_special_tokens=False).ids
        assert encoder.decode(np.asarray(ids, np.int64)) == text


def test_byte_bpe_of_a_table(spark, docs, no_docs, rows):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    lexicon = byte_bpe.build_lexicon(docs, path, scratch_dir(spark, "test-lexicon"))
    encoded = byte_bpe.encode_texts(docs, path, lexicon)
    expected = Counter((i, tuple(tokenizer.encode(t or "", add_special_tokens=False).ids), t or "") for i, t, *_ in rows)
    assert Counter((r.doc_id, tuple(r.ids), r.text) for r in byte_bpe.decode_ids(encoded, path, lexicon).collect()) == expected
    assert Counter((r.doc_id, tuple(r.ids), r.text) for r in byte_bpe.encode_texts(docs, path, lexicon, decoded=True).collect()) == expected
    assert byte_bpe.encode_texts(no_docs, path, byte_bpe.build_lexicon(no_docs, path, scratch_dir(spark, "test-lexicon"))).count() == 0


def test_fingerprints_follow_edits(docs, no_docs, rows):
    signed = order_minhash.with_signature(docs, "text", "signature")
    got = {r.doc_id: r.signature for r in signed.collect()}
    assert got[0] == got[1] == got[2] == [] and len(got[5]) == 64
    near = signed.where("doc_id = 22").selectExpr("signature a").crossJoin(signed.where("doc_id in (23, 9)").selectExpr("doc_id", "signature b"))
    near = {r.doc_id: r.near for r in near.select("doc_id", order_minhash.likeness("a", "b").alias("near")).collect()}
    assert near[23] > 0.7 and near[9] < 0.1
    following = order_minhash.with_next(docs.select("doc_id", "text"), ["doc_id"], lambda rows: rows).collect()
    order = sorted((r[0] for r in rows if r[0] is not None), reverse=True)
    assert Counter((r.doc_id, r.next_doc_id) for r in following) == Counter(zip([*order, None], [*order[1:], None, order[0]]))
    assert order_minhash.with_next(no_docs.select("doc_id", "text"), ["text"], lambda rows: rows).count() == 0


def test_fingerprints_keep_all_columns(spark):
    names = ["words", "mask", "grams", "runs", "numbered", "least", "row", "key", "range", "number", "guest", "signature"]
    docs = spark.createDataFrame([(2**60 + i, f"text {i}", *names) for i in range(4)], ["doc_id", "text", *names])
    signed = order_minhash.with_signature(docs, "text", "found")
    assert signed.columns == [*docs.columns, "found"] and signed.drop("found").exceptAll(docs).count() == 0
    following = order_minhash.with_next(docs, ["doc_id"], lambda rows: rows)
    assert following.drop("next_doc_id").exceptAll(docs).count() == 0
    assert {r.doc_id - 2**60: r.next_doc_id - 2**60 for r in following.collect()} == {3: 2, 2: 1, 1: 0, 0: 3}


def test_lines_of_form_feeds_are_blank(spark):
    texts = [(1, "f\nf\nf"), (2, "\f\n\f\n \f\n\x0b")]
    got = quality_rules.judge(spark.createDataFrame(texts, "doc_id long, text string")).collect()
    assert {r.row.doc_id: (r.n_dup_lines, r.n_words) for r in got} == {1: (2, 3), 2: (0, 0)}


def test_blocks_reach_aliases_but_not_allowed_urls(spark):
    urls = [(1, "http://a.org/x"), (2, "https://b.net/y?q"), (3, "http://c.net/z"), (4, None), (5, "nonsense"), (6, "http://Sub.A.org/x/1#f"), (6, "http://Sub.A.org/x/1#f"), (7, "http://d.net/")]
    links = [("http://a.org/x", "https://b.net/y?q"), ("https://b.net/y?q", "http://moved.net/"), ("http://moved.net/", "http://c.net/z"), ("http://d.net/", None)]
    got = url_equivalence.judge_urls(spark.createDataFrame(urls, "page_id long, url string"), spark.createDataFrame(links, "source string, target string"),
                                     {"a.org/x": "block", "a.org/x/": "allow", "org/": "allow"})
    verdicts = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in got.collect()}
    assert verdicts[1] == ("a.org", "/x", "a.org/x", "block") and verdicts[2] == ("b.net", "/y", None, "block")
    assert verdicts[3][3] == "block" and verdicts[4] == verdicts[5] == ("", "", None, "allow")
    assert verdicts[6] == ("sub.a.org", "/x/1", "a.org/x/", "allow") and verdicts[7][3] == "allow"


def test_relative_links_stay_on_their_host(spark):
    targets = {"/en/1": "http://a.org/en/1", "2?x#y": "http://a.org/b/2?x#y", "../c/./d/..": "http://a.org/c/", "//b.org/e": "http://b.org/e", "?q": "http://a.org/b/p?q",
               "HTTPS://c.org/../f": "HTTPS://c.org/../f", "#top": "http://a.org/b/p?k#top"}
    page = lambda target: f'<link rel="canonical" href="{target}">'
    pages = spark.createDataFrame([("http://a.org/b/p?k", page(t)) for t in targets] + [("no host", page("/en/1")), ("http://d.org", page("g"))], "url string, html string")
    assert {r.target for r in url_equivalence.canonical_links(pages).collect()} == {*targets.values(), "http://d.org/g"}
    crawled = [(1, "http://a.net/old", page("/en/1")), (2, "http://b.net/old", page("/en/1")), (3, "http://a.net/en/1", "")]
    got = url_equivalence.judge_pages(spark.createDataFrame(crawled, "page_id long, url string, html string"),
                                      spark.createDataFrame([], "source string, target string"), {"a.net/en/": "block"})
    assert {r.page_id: r.verdict for r in got.collect()} == {1: "block", 2: "allow", 3: "block"}


def test_replies_join_the_message_they_quote(spark):
    # Messages made up for this test.
    messages = [(1, "Shall we order pipes?\nThanks"), (2, "Yes, forty.\n> Shall we order pipes?"), (3, "Thanks"),
                (4, "Done.\n> Yes, forty.\n>> Shall we order pipes?"), (5, None), (6, "> never written here\nHello"), (7, ">> Shall we order  PIPES?\nLate")]
    got = {r.message_id: r for r in quotations.conversations_without_quotes(spark.createDataFrame(messages, "message_id long, text string")).collect()}
    assert {i: (r.conversation_id, r.parent_id, r.depth) for i, r in got.items()} == {
        1: (1, None, 0), 2: (1, 1, 1), 3: (3, None, 0), 4: (1, 2, 2), 5: (5, None, 0), 6: (6, None, 0), 7: (1, 1, 1)}
    assert [got[i].text for i in (2, 4, 5, 6)] == ["Yes, forty.", "Done.", "", "Hello"]


def test_replies_to_common_words_join_the_nearest_message(spark):
    # Messages made up for this test.
    messages = [(i, "Hello" if i % 3 == 0 else "Hi\n> Hello" if i % 3 == 1 else f"Bye {i}\n> Hi\n>> Hello") for i in range(60)]
    got = quotations.conversations_without_quotes(spark.createDataFrame(messages, "message_id long, text string")).collect()
    assert {(r.message_id, r.conversation_id, r.depth) for r in got} == {(i, i - i % 3, i % 3) for i in range(60)}


def test_replies_join_the_message_that_wrote_the_whole_quotation(spark):
    # Messages made up for this test.
    template = "Please find the weekly stock report for your plant below"
    messages = [(1, f"{template}\nPipes\nRegards, Ann"), (2, f"{template}\nValves\nRegards, Ben"), (3, f"Thanks\n> {template}\n> Pipes\n> Regards, Ann"),
                (4, f"Fine\n> {template}\n> Pipes"), (5, "Pipes"), (6, f"Good\n> {template}\n> Pipes"), (7, f"Late\n> {template}"),
                (8, f"{template}\n> something\nRegards, Cem"), (9, template), (10, f"So\n> {template}\n>> something\n> Regards, Cem")]
    got = quotations.conversations_without_quotes(spark.createDataFrame(messages, "message_id long, text string").repartition(3)).collect()
    assert {r.message_id: r.parent_id for r in got if r.parent_id} == {3: 1, 4: 1, 6: 1, 7: 2, 10: 8}


def test_messages_without_id_keep_their_texts(spark):
    # Messages made up for this test.
    messages = [(None, "One\n> Two"), (None, "Two"), (None, "Two"), (None, None), (1, "Two")]
    got = quotations.conversations_without_quotes(spark.createDataFrame(messages, "message_id long, text string")).collect()
    assert Counter((r.message_id, r.conversation_id, r.parent_id, r.depth, r.text) for r in got) == {
        (None, None, None, 0, "One"): 1, (None, None, None, 0, "Two"): 2, (None, None, None, 0, ""): 1, (1, 1, None, 0, "Two"): 1}


def test_digest_of_kept_lines(docs, rows):
    marked = {r.doc_id: r for r in line_dedup.with_bitmaps(docs, 12).collect()}
    text = line_dedup.kept_text(marked[9].text, marked[9].kept_lines)
    plain = "\n".join(line for line in rows[9][1].split("\n") if line != "Shared  footer")
    assert hashlib.sha256(text.encode()).digest() == hashlib.sha256(plain.encode()).digest()
