"""Corpus operators on whole texts against brute force, round trips and the libraries."""

from __future__ import annotations

import hashlib
import itertools
import math
import os
import random
import re
import tracemalloc
import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from stakelens.llm import contamination, domain_loss, ngram_join, piece_spans, sharding, token_store, toxicity, weak_quality


def lowered(text: str | None) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def groups(links: list[tuple[int, int]], nodes: list[int]) -> dict[int, int]:
    """Smallest node reachable from each node."""
    label = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(label[a], label[b])
            changed |= label[a] != low or label[b] != low
            label[a] = label[b] = low
    return label


@pytest.mark.parametrize(("tile", "part"), [(ngram_join.TILE_SETS, ngram_join.PART_SETS), (4, 2)])
def test_near_duplicates_match_all_pairs(docs, texts, monkeypatch, tile, part):
    monkeypatch.setattr(ngram_join, "TILE_SETS", tile)
    monkeypatch.setattr(ngram_join, "PART_SETS", part)
    sets = {}
    for i, text in texts:
        w = re.findall(r"[^\x20\x09-\x0D]+", lowered(text))
        sets[i] = {tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    ids = sorted(sets)
    links = [(a, b) for a in ids for b in ids if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    want = groups(links, ids)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in ngram_join.similar_documents(docs).collect()}
    assert got == {i: (len(sets[i]), want[i]) for i in ids}
    assert len({want[i] for i in range(100, 140)}) < 40


def test_similar_sets_always_share_an_index_entry():
    rng = np.random.default_rng(3)
    for size in [1, 2, 3, 4, 5, 7, 8, 15, 16, 33, 64, 200] * 8:
        base = rng.integers(1, 2**63, size, dtype=np.uint64)
        common = np.sort(base[: rng.integers(0, size + 1)])
        new = rng.integers(1, 2**63, size // 8, dtype=np.uint64)
        sets = [np.unique(base), np.unique(np.concatenate([base[size // 8 :], new]))]
        entry, owner = ngram_join.index_entries(np.concatenate(sets), np.cumsum([0, *map(len, sets)]), common, (75, 100))
        both = len(np.intersect1d(*sets))
        if 100 * both >= 75 * (len(sets[0]) + len(sets[1]) - both):
            assert set(entry[owner == 0]) & set(entry[owner == 1])


def test_one_entry_stands_for_all_that_the_same_sets_share():
    entries, nodes = [1, 1, 1, 2, 2, 2, 3, 3, 4], [7, 8, 9, 7, 8, 9, 7, 8, 9]
    packed = {"bucket": [2], "entries": [np.array(entries, np.uint32).tobytes()], "nodes": [np.array(nodes, np.int64).tobytes()]}
    groups = {}
    for row in ngram_join._shared_entries(pa.table(packed)).to_pylist():
        groups.setdefault(row["entry"], []).append(row["node"])
    assert sorted(groups.values()) == [[7, 8], [7, 8, 9]]


def test_benchmark_windows_match_a_plain_search(spark, docs, texts):
    known = {i: t for i, t in texts}
    passage = " ".join(known[5].split()[50:75])
    items = [(1, passage), (2, "One, two!"), (3, None), (4, ""), (5, passage), (6, "never seen here")]
    windows: dict[tuple, set] = {}
    split = lambda t: re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered(t).encode())
    for i, t in items:
        w = split(t)
        for k in range(max(1, len(w) - 9) if w else 0):
            windows.setdefault(tuple(w[k : k + 10]), set()).add(i)
    want = {}
    for i, t in texts:
        w, hit, found = split(t), set(), set()
        for size in {len(x) for x in windows}:
            for k in range(len(w) - size + 1):
                if owners := windows.get(tuple(w[k : k + size])):
                    hit |= set(range(k, k + size))
                    found |= owners
        want[i] = (len(w), len(hit), sorted(found))
    frame = spark.createDataFrame(items, "item_id long, text string")
    rows = contamination.find_contamination(docs, frame).collect()
    assert {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in rows} == want
    longest = next(r for r in rows if r.doc_id == 5)
    assert (longest.longest_words, longest.longest_item, longest.longest_at) == (25, 1, 50)
    clean = contamination.remove_contaminated(docs, frame)
    assert clean.columns == docs.columns
    assert {r.doc_id for r in clean.collect()} == {i for i, w in want.items() if not w[1]}


def test_benchmark_texts_without_id_count(spark):
    docs = spark.createDataFrame([(1, "so one two three it is"), (2, "four five"), (3, "six")], "doc_id long, text string")
    items = spark.createDataFrame([(None, "one two three"), (7, "four five")], "item_id long, text string")
    rows = {r.doc_id: (r.n_hit, r["items"], r.longest_words, r.longest_item, r.longest_at) for r in contamination.find_contamination(docs, items).collect()}
    assert rows == {1: (3, [], 3, None, 1), 2: (2, [7], 2, 7, 0), 3: (0, [], 0, None, None)}
    assert [r.doc_id for r in contamination.remove_contaminated(docs, items).collect()] == [3]


def test_token_files_give_back_the_ids_of_the_library(spark, docs, texts, work_dir):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library, folder, start, want = Tokenizer.from_file(path), f"{work_dir}/tokens", 0, {}
    for i, text in sorted(texts, key=lambda r: r[0]):
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        want[i] = (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    token_store.write_tokens(docs, folder, path)
    assert {r.doc_id: tuple(r)[1:] for r in token_store.read_tokens(spark, folder).collect()} == want


def test_added_tokens_are_pieces_of_their_own(spark, work_dir):
    from tokenizers import Tokenizer

    # Made up for the test: the name of an added token within, around and next to other text.
    texts = ["a<|endoftext|>b", "a <|endoftext|> b", "<|endoftext|><|endoftext|>", "it's \n <|endoftext|>'s", "<|endoftext", "|>x'<|endoftext|>s"]
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    want = [np.array([*Tokenizer.from_file(path).encode(t, add_special_tokens=False).ids, 0], "<u4") for t in texts]
    folder = f"{work_dir}/added_tokens"
    token_store.write_tokens(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), folder, path)
    rows = sorted(token_store.read_tokens(spark, folder).collect())
    assert [(r.n_tokens, r.ids_crc32) for r in rows] == [(len(w), zlib.crc32(w.tobytes())) for w in want]


def test_elias_fano_selects_every_number():
    rng = random.Random(1)
    for size, top in [(0, 0), (1, 0), (1, 10**12), (700, 3), (700, 10**6), (5, 5)]:
        values = sorted(rng.randint(0, top) for _ in range(size))
        code = token_store.EliasFano.from_bytes(token_store.EliasFano.encode(np.array(values, dtype=np.int64)).to_bytes())
        assert code.decode().tolist() == values == [code.select(i) for i in range(size)]


def test_pieces_match_the_library_and_cover_the_text(docs, texts):
    import sentencepiece

    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    got = {r.doc_id: r for r in piece_spans.encode_documents(docs, path).collect()}
    digests = {r.doc_id: r for r in piece_spans.round_trips(docs, path).collect()}
    for i, text in texts:
        ids = library.encode(text or "")
        assert got[i].ids == ids
        assert got[i].lossless
        assert not ids or got[i].ends[-1] == len((text or "").encode())
        full = np.array([1, *ids, 2], "<u4").tobytes()
        assert digests[i].ids_sha256 == hashlib.sha256(full).hexdigest()
        assert digests[i].decoded_sha256 == hashlib.sha256((text or "").encode()).hexdigest()


def test_shards_have_nearly_equal_bytes(docs, texts, no_docs):
    rows = sharding.shard_documents(docs, 4).collect()
    assert {r.doc_id: (r.size, r.text_crc32) for r in rows} == {i: (len((t or "").encode()) + 16, zlib.crc32((t or "").encode())) for i, t in texts}
    slots = {s: sorted(r.slot for r in rows if r.shard == s) for s in {r.shard for r in rows}}
    assert all(s == list(range(len(s))) for s in slots.values())
    sizes = [sum(r.size for r in rows if r.shard == s) for s in range(4)]
    mean = sum(sizes) / 4
    assert max(abs(s - mean) for s in sizes) <= max(r.size for r in rows) + mean / 100
    assert sharding.shard_documents(no_docs, 4).count() == 0


@pytest.fixture(scope="module")
def labelled(spark):
    """Invented prose in which made-up insults mark toxic texts, and junk of several kinds."""
    rng = random.Random(9)
    words = ["".join(rng.choices("abcdefgh", k=rng.randint(2, 8))) for _ in range(300)]
    rows = []
    for i in range(900):
        text = rng.choices(words, k=rng.randint(30, 120))
        toxic = i % 3 == 0
        if toxic:
            text.insert(rng.randrange(len(text)), rng.choice(["zuffhead", "zuffling", "grobble"]))
        rows.append((i, " ".join(text), int(toxic)))
    return spark.createDataFrame(rows, "doc_id long, text string, toxic int")


def test_toxicity_on_held_out_texts(labelled, no_docs, docs):
    model = toxicity.fit_toxicity(labelled.select("doc_id", "text"), labelled.where("doc_id % 5 != 0").select("doc_id", "toxic"))
    held = labelled.where("doc_id % 5 = 0")
    rows = toxicity.score_toxicity(held, model).join(held.withColumnRenamed("toxic", "label"), "doc_id").collect()
    assert np.mean([r.toxic == bool(r.label) for r in rows]) > 0.95
    assert all(0 <= r.score <= 1 for r in toxicity.score_toxicity(docs, model).collect())
    assert toxicity.remove_toxic(no_docs, model).columns == no_docs.columns


def test_toxicity_learns_from_every_labelled_text(spark, labelled, monkeypatch):
    # A made-up insult of texts that training doesn't start on; all other texts are as before.
    monkeypatch.setattr(toxicity, "FIRST_TEXTS", 200)
    order = [r.doc_id for r in labelled.where("toxic = 1").orderBy(F.xxhash64("doc_id"), "doc_id").collect()]
    late = F.col("doc_id").isin(order[200:])
    texts = labelled.withColumn("text", F.when(late, F.regexp_replace("text", "zuffhead|zuffling|grobble", "mirkwort")).otherwise(F.col("text")))
    model = toxicity.fit_toxicity(texts.select("doc_id", "text"), texts.select("doc_id", "toxic"))
    rows = toxicity.score_toxicity(texts.where(late), model).collect()
    assert len(rows) == 100
    assert np.mean([r.toxic for r in rows]) > 0.95


def test_labelled_texts_are_stored_compressed(spark, work_dir):
    stored = lambda: sum(p.stat().st_size for p in Path(work_dir, "checkpoints").rglob("*") if p.is_file())
    # Texts made up for this test.
    texts = [(i, f"{('fine', 'vile')[i % 2]} words of text {i} " * 800, i % 2) for i in range(100)]
    rows, before = spark.createDataFrame(texts, "doc_id long, text string, toxic int"), stored()
    toxicity.fit_toxicity(rows.drop("toxic"), rows.drop("text"))
    assert stored() - before < sum(len(t) for _, t, _ in texts) / 4


@pytest.mark.parametrize("known", ["toxic IS NULL", "toxic = 1", "toxic = 0"])
def test_without_both_labels_nothing_is_toxic(labelled, docs, known):
    model = toxicity.fit_toxicity(labelled.select("doc_id", "text"), labelled.where(known).select("doc_id", "toxic"))
    assert toxicity.score_toxicity(docs, model).where("toxic OR score >= 0.5").count() == 0
    assert toxicity.remove_toxic(docs, model).count() == docs.count()


def test_quality_without_labels(spark, labelled):
    def spoil(row) -> tuple:
        words = row.text.split()
        junk = [lambda: " | ".join(words), lambda: " ".join(w.upper() + "!!" for w in words), lambda: " ".join(w for w in words for _ in range(9)), lambda: " ".join(w + "%%%" for w in words)]
        return (row.doc_id, junk[row.doc_id // 7 % 4]() if row.doc_id % 7 == 0 else row.text)

    # Made-up characters in a row, as long as sentences of scripts written without spaces.
    rng = random.Random(2)
    scripts = [(0x4E00, 0x9000, "。"), (0x3042, 0x3090, "、"), (0x0E01, 0x0E2E, " ")]
    sentence = lambda a, b, end: "".join(chr(rng.randint(a, b)) for _ in range(rng.randint(15, 60))) + end
    unspaced = [(10000 + i, "\n".join(sentence(*scripts[i % 3]) for _ in range(rng.randint(5, 30)))) for i in range(450)]
    frame = spark.createDataFrame([*map(spoil, labelled.collect()), (9999, None), *unspaced], "doc_id long, text string")
    kept = {r.doc_id: r.keep for r in weak_quality.score_quality(frame, weak_quality.fit_quality(frame)).collect()}
    assert not kept.pop(9999)
    assert np.mean([kept.pop(i) for i, _ in unspaced]) > 0.98
    assert np.mean([keep == (i % 7 != 0) for i, keep in kept.items()]) > 0.98


def test_quality_training_holds_no_texts_on_the_driver(spark):
    text = F.concat(F.repeat(F.lit("quiet words about rivers and hills. "), 1200), F.col("doc_id").cast("string"))
    junk = F.repeat(F.lit("%% ## $$ "), 3000)
    docs = spark.range(200).withColumnRenamed("id", "doc_id").withColumn("text", F.when(F.col("doc_id") % 4 == 0, junk).otherwise(text))
    tracemalloc.start()
    weights = weak_quality.fit_quality(docs)
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    size = docs.agg(F.sum(F.length("text"))).first()[0]
    assert most < size, (most, size)
    assert {r.keep for r in weak_quality.score_quality(docs.where("doc_id % 4 = 0"), weights).collect()} == {False}


def test_domain_loss_prefers_the_target(labelled, docs, no_docs):
    rows = domain_loss.score_domain(docs, docs.where("doc_id >= 100 AND doc_id < 140").select("doc_id")).collect()
    assert next(r.difference for r in rows if r.doc_id == 0) is None
    near = [r.difference for r in rows if 100 <= r.doc_id < 140]
    far = [r.difference for r in rows if 10 <= r.doc_id < 70]
    assert max(near) < np.median(far)
    assert domain_loss.score_domain(no_docs, no_docs.select("doc_id")).count() == 0


def test_domain_loss_matches_plain_counts(docs, texts, monkeypatch):
    monkeypatch.setattr(domain_loss, "USUAL_WORDS", 50)
    split = lambda t: re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered(t).encode())
    corpus = {i: split(t) for i, t in texts}
    chosen = {i for i in corpus if i % 3 == 0}
    models = []
    for ids in (corpus, chosen):
        single = Counter(w for i in ids for w in corpus[i])
        models.append((single, Counter(p for i in ids for p in itertools.pairwise(corpus[i]))))
    near = models[1][0].total()
    rows = {r.doc_id: r for r in domain_loss.score_domain(docs, docs.where("doc_id % 3 = 0").select("doc_id")).collect()}
    assert rows.keys() == corpus.keys()
    for i, words in corpus.items():
        want = []
        for single, pairs in models:
            scale, loss = near / single.total(), 0.0
            for before, word in zip([None, *words], words, strict=False):
                share = (single[word] * scale + 0.1) / (near + 0.1 * len(models[0][0]))
                loss -= math.log((pairs[before, word] * scale + 8 * share) / (single[before] * scale + 8))
            want.append(loss / max(1, len(words)))
        assert rows[i].n_words == len(words)
        if words:
            assert (rows[i].background_loss, rows[i].target_loss) == pytest.approx(want, abs=1e-5)
