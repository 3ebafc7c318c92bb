"""Quality rules, toxicity, page texts, archives and tokens, on small invented rows and the sample tables."""

import base64
import hashlib
import html
import os
import random
import re
import tempfile
import time
import zlib

import numpy as np
import tiktoken
from pyspark.sql import functions as F

import corpus_pipeline
from gavel.llm import bpe, extraction, jobs, quality, toxicity, warc
from gavel.llm.layouts import labelled_pages
from tests.conftest import data_root
from tests.llm import brute


def frame(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")


def test_counts_match_plain_version():
    pick = random.Random(1)
    texts = ["", " \n ", "a b c\na b c\n\nd", "one two three four five six seven eight " * 3, "<b>#é漢 *$%&|>"]
    texts += [" ".join(pick.choice("ab") for _ in range(pick.randrange(60))) for _ in range(200)]
    assert [quality.base_counts(t) for t in texts] == [brute.quality(t) for t in texts]


def test_debris_goes_and_prose_stays(spark):
    folder = data_root()
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    seen = jobs.quality_verdicts(spark, folder).where("not base_failed").join(labels, "doc_id").groupBy("quality").agg(F.avg(F.col("kept").cast("int"))).collect()
    shares = dict(map(tuple, seen))
    assert shares[1] == 1 and shares[0] < 0.1


def test_quality_of_odd_rows(spark):
    docs = frame(spark, [None, "", "word " * 19, "x" * 100_000])
    nobody = docs.where("false").select("doc_id")
    assert [r.kept for r in quality.report(docs, nobody).collect()] == [False] * 4
    assert quality.report(docs.limit(0), nobody).count() == 0


def test_toxicity_of_held_out_documents(spark):
    pick = random.Random(2)
    plain = "river stone market evening letter window garden music winter road".split()
    texts, toxic = [], []
    for n in range(600):
        words = [pick.choice(plain) for _ in range(60)]
        toxic.append(n % 5 == 0)
        if toxic[-1]:  # made-up insults of one stem
            words[pick.randrange(60)] = "grubble" + pick.choice(["ro", "nix", "", "ta"])
        texts.append(" ".join(words))
    labels = spark.createDataFrame([(i, int(t)) for i, t in enumerate(toxic)], "doc_id long, toxic int")
    rows = toxicity.score_documents(frame(spark, texts + [None, ""]), labels).collect()
    held = [r for r in rows if r.held_out and r.doc_id < 600]
    assert len(held) > 80 and np.mean([r.predicted == toxic[r.doc_id] for r in held]) > 0.97
    assert all(0 <= r.score <= 1 for r in rows) and len(rows) == 602


def test_toxicity_of_short_and_very_long_texts(spark):
    pick = random.Random(3)
    plain = "river stone market evening letter window garden music winter road".split()
    texts = [[pick.choice(plain) for _ in range(60)] for _ in range(600)]
    for n in range(0, 600, 5):  # made-up insults of one stem
        for at in pick.sample(range(60), 4):
            texts[n][at] = "grubble" + pick.choice(["ro", "nix", "", "ta"])
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(600)], "doc_id long, toxic int")
    lone, long = ["grubblenix"], texts[0] + [pick.choice(plain) for _ in range(20_000)]
    rows = toxicity.score_documents(frame(spark, [" ".join(t) for t in [*texts, lone, long, []]]), labels).collect()
    assert [r.predicted for r in sorted(rows)[600:]] == [1, 0, 0]


def test_toxicity_model_keeps_rare_expressions(spark):
    pick = random.Random(4)
    texts = [" ".join("".join(chr(pick.randrange(0x4E00, 0x9F00)) for _ in range(4)) for _ in range(420)) for _ in range(600)]
    learnt = next(i for i in range(0, 600, 5) if zlib.crc32(str(i).encode()) % 5 > 1)
    texts[learnt] += " grubble"  # a made-up insult, seen once among more than 500,000 n-grams
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(600)], "doc_id long, toxic int")
    rows = toxicity.score_documents(frame(spark, texts + ["grubble", "snaffle"]), labels).where("doc_id >= 600").collect()
    insult, unknown = (r.log_ratio for r in sorted(rows))
    assert insult > unknown + 0.01


def test_toxicity_is_the_same_by_joins(spark, monkeypatch):
    folder = data_root("sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    docs = docs.union(frame(spark, [None, "", "1 2", "one one two"])).union(docs.limit(3))
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    copied = sorted(toxicity.score_documents(docs, labels).collect())
    monkeypatch.setattr(toxicity, "COPIED", 0)
    joined = sorted(toxicity.score_documents(docs, labels).collect())
    assert [r.doc_id for r in copied] == [r.doc_id for r in joined]
    assert np.allclose([[r.score, r.log_ratio] for r in copied], [[r.score, r.log_ratio] for r in joined], atol=1e-4)


def test_toxicity_without_labels(spark):
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    assert [r.score for r in toxicity.score_documents(frame(spark, ["a b", None]), labels).collect()] == [0, 0]


def test_layouts_are_learnt():
    model = extraction.train(labelled_pages()[::2])
    right = total = 0
    for text in labelled_pages()[1::2]:
        page = extraction.Page(text)
        odds = model.odds(page)[0]
        right += sum((odds[node] > 0) == page.labels[node] for node, _ in page.texts)
        total += len(page.texts)
    assert right / total > 0.93


def test_messages_give_exact_marginals():
    from itertools import product
    from math import exp, log
    model, page = extraction.train(labelled_pages(11), rounds=20), extraction.Page("<div class='ad'><p>a<p>b</div><article>c<p>d")
    n = len(page.parents)
    sums = np.zeros((n, 2))
    for labels in product((0, 1), repeat=n):
        score = sum(model.weights.get(t, 0) for i in range(n) if labels[i] for t in page.traits[i])
        score += sum((0.0, *model.edges[page.marked[i]])[2 * labels[page.parents[i]] + labels[i]] for i in range(1, n))
        for i in range(n):
            sums[i, labels[i]] += exp(score)
    assert np.allclose(model.odds(page)[0], [log(b / a) for a, b in sums])


def test_article_text_of_sample_pages(spark):
    pages = {r.page_id: r.html for r in spark.read.parquet(f"{data_root()}/pages.parquet").collect()}
    for row in jobs.page_texts(spark, data_root()).collect():
        article = pages[row.page_id].partition("<article>")[2].partition("</article>")[0]
        blocks = (" ".join(html.unescape(re.sub("<[^>]*>", " ", b)).split()) for b in re.split("</?(?:p|h1)>", article))
        assert row.text == "\n".join(filter(None, blocks)) and row.n_chars == len(row.text)


def test_broken_pages_have_a_defined_text(spark):
    model = extraction.train(labelled_pages())
    texts = [None, "", "<", "plain", "<article><p>a&nbsp;&amp;  b<script>x</p></script><p>c<i>d</i><br>e", "<div>" * 3000 + "x"]
    rows = extraction.main_text(frame(spark, texts), model, "text").orderBy("doc_id").collect()
    assert rows[0].main_text == rows[1].main_text == "" and rows[4].main_text == "a & b\ncd e"


def test_optional_tags_may_be_left_out():
    model = extraction.train(labelled_pages())
    article = "<article><h1>Title</h1><p>" + "A sentence of the story. " * 9 + "</p>{}<p>" + "More of the story here. " * 9 + "</p></article>"
    whole = model.text(f"<html><head><title>t</title></head><body>{article.format('')}</body></html>")
    assert whole.count("story") == 18 and whole.startswith("Title")
    for start in ("<head><title>t</title>", "<title>t</title>", "<html><head><meta charset=utf-8><title>t</title><body>", ""):
        assert model.text(start + article.format("")) == whole
    assert model.text(article.format("<button>Share")) == whole
    assert model.text("<head><title>t</title>plain text").endswith("plain text") or not model.text("plain text")
    started = time.monotonic()
    model.text("<div><i>x</b></span>" * 50_000 + "</p></section>" * 50_000)
    assert time.monotonic() - started < 30


def test_archives_give_every_page_back(spark):
    odd = ["", None, "a\r\n\r\n", "a\r\n\r\nWARC/1.1\r\nb", "\r\n\r\nWARC/1.1\r\n\r\n\r\nWARC/1.1\r\n", "é漢😀" * 5000, "same", "same", "same", "\r"]
    pick = random.Random(3)
    odd += ["".join(pick.choice(["\r\n", "\r", "\n", "WARC/1.1", "x"]) for _ in range(30)) for _ in range(200)]
    rows = [(i, f"http://www.site{i % 7}.example.org/p{i % 3}", h) for i, h in enumerate(odd)] + [(7, "http://[", "same"), (None, None, "last")]
    folder = tempfile.mkdtemp(prefix="archives-") + "/new"
    warc.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), folder, "2025-01-01T00:00:00Z")
    got = warc.capture_index(warc.read_runs(spark, folder)).orderBy("place").collect()
    assert len(got) == len(rows) and [r.url_key for r in got] == sorted(r.url_key for r in got)
    first = {}
    for i, _, payload in rows:
        first.setdefault(payload or "", i)
    for r in got:
        payload = ("last" if r.page_id is None else odd[r.page_id]) or ""
        raw = payload.encode()
        assert (r.payload_bytes, r.payload_digest) == (len(raw), base64.b32encode(hashlib.sha1(raw).digest()).decode())
        assert (r.record_type, r.refers_to) == (("response", None) if first[payload] == r.page_id else ("revisit", first[payload]))


def test_loser_tree_merges_any_number_of_runs():
    pick = random.Random(4)
    for k in range(9):
        runs = [sorted(({"url_key": str(pick.randrange(9)), "captured_at": "", "page_id": pick.randrange(50)} for _ in range(pick.randrange(12))), key=warc.order_of)
                for _ in range(k)]
        assert list(map(warc.order_of, warc.merge_runs(runs))) == sorted(warc.order_of(c) for run in runs for c in run)


def test_tokens_match_reference_encoder(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    ranks = bpe.read_ranks(path)
    reference = tiktoken.Encoding("reference", pat_str=bpe.SPLIT, mergeable_ranks=ranks, special_tokens={})
    pick = random.Random(5)
    texts = [None, "", "<|endoftext|>", "x" * 20_000] + ["".join(pick.choice("ab 1'sé \n\t.漢😀\xa0") for _ in range(pick.randrange(30))) for _ in range(300)]
    for row in bpe.decode(bpe.encode(frame(spark, texts), path), path).collect():
        text = texts[row.doc_id] or ""
        assert row.ids == reference.encode_ordinary(text) and row.decoded == text
        assert not text or (row.offsets[0][0] == 0 and row.offsets[-1][1] == len(text))
    for row in bpe.round_trip(frame(spark, texts), path).collect():
        assert row.decoded_sha256 == brute.sha(texts[row.doc_id] or "")


def test_pipeline_runs_over_odd_tables(spark):
    folder = data_root("odd")
    packed = corpus_pipeline.run(spark, folder)
    assert packed.count() > 0 and packed.agg(F.max("n_chars")).first()[0] <= 8192


def test_a_stopped_pipeline_goes_on(spark, monkeypatch):
    folder, ran = data_root("sf0.001"), []

    def watched(name, stage, fail):
        def run(*args):
            ran.append(name)
            if fail:
                raise RuntimeError("stopped")
            return stage(*args)
        return name, run
    stages = corpus_pipeline.STAGES
    monkeypatch.setattr(corpus_pipeline, "STAGES", [watched(n, s, n == "near dedup") for n, s in stages])
    try:
        corpus_pipeline.run(spark, folder, "stopped")
    except RuntimeError:
        ran.append("stop")
    monkeypatch.setattr(corpus_pipeline, "STAGES", [watched(n, s, False) for n, s in stages])
    resumed = corpus_pipeline.run(spark, folder, "stopped")
    assert ran == ["quality rules", "exact dedup", "near dedup", "stop", "near dedup", "secret scans", "packing"]
    assert resumed.count() == corpus_pipeline.run(spark, folder).count()
