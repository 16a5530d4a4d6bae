"""Corpus operators against brute-force versions, on small rows made up for the tests."""

from __future__ import annotations

import hashlib
import json
import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from spindle.llm import (bpe, contamination, exact_dedup, language, near_dedup, repeated_passages, shards, shingles,
                         suffix_sort, token_files, token_totals, toxicity)

SCHEMA = "doc_id bigint, text string, lang string, source string, id string, size int, shard string, key string"
WORDS = "red blue green stone river cloud paper seven window garden silver music letter winter".split()


@pytest.fixture(scope="module")
def tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def prose(seed: int, n: int) -> str:
    pick = random.Random(seed)
    return " ".join(pick.choice(WORDS) + pick.choice(["", "s", ",", "."]) for _ in range(n))


def odd_texts() -> list[str | None]:
    """Made-up texts: null, empty, blank, tied and repeated ones, a long one and odd signs."""
    base = prose(1, 120)
    return [None, "", "   ", "\n\t", "word", "two  Words", base, base, base.upper(), base + " end", base.replace(" ", "\n"),
            prose(2, 9000), "é日本 ½ '' don't we'll", "a" * 3000, "ab " * 800, "<|endoftext|>x<|endoftext|>", prose(3, 60) + base, "🙂" * 40]


def documents(spark, texts):
    """Rows whose other columns carry names that operators use themselves."""
    return spark.createDataFrame([(i, t, "en", "s", "x", 1, "y", "k") for i, t in enumerate(texts)], SCHEMA)


def by_id(df) -> dict[int, object]:
    return {r.doc_id: r for r in df.collect()}


def test_split_and_merge_follow_the_library(tokenizer_file):
    spec = bpe.read_spec(tokenizer_file)
    library = Tokenizer.from_str(spec)
    pick = random.Random(7)
    texts = [t or "" for t in odd_texts()] + ["".join(pick.choice(" '\nastrevldm1!é 日\t") for _ in range(pick.randint(0, 40)))
                                             for _ in range(3000)]
    wanted = [e.ids for e in library.encode_batch(texts, add_special_tokens=False)]
    for encoder in (bpe.text_encoder(spec), token_files.library_encoder(spec)):
        found = encoder.encode([t.encode() for t in texts[:15]]) + encoder.encode([t.encode() for t in texts[15:]])
        assert [np.frombuffer(x, "<u4").tolist() for x in found] == wanted


def test_text_joined_from_thousands_of_documents(tokenizer_file):
    """A made-up text with special tokens between documents, some of them empty."""
    spec = bpe.read_spec(tokenizer_file)
    text = "<|endoftext|>".join(prose(i, i % 4) for i in range(5000))
    wanted = Tokenizer.from_str(spec).encode(text, add_special_tokens=False).ids
    for encoder in (bpe.text_encoder(spec), token_files.library_encoder(spec)):
        found = encoder.encode([b"red stone", text.encode(), b""])
        assert np.frombuffer(found[1], "<u4").tolist() == wanted
        assert len(found[0]) > 0 and found[2] == b""


def test_encode_and_decode_round_trip(spark, tokenizer_file):
    texts = odd_texts()
    df = documents(spark, texts)
    found = by_id(bpe.decode(bpe.encode(df, tokenizer_file), tokenizer_file))
    assert [found[i].decoded for i in range(len(texts))] == [t or "" for t in texts]
    assert found[0].token_ids == [] and found[0].source == "s"
    assert bpe.encode(df.limit(0), tokenizer_file).count() == 0
    odd_ids = spark.createDataFrame([([50256, -1, 99999999, None],), (None,)], "token_ids array<int>")
    assert [r.decoded for r in bpe.decode(odd_ids, tokenizer_file).collect()] == ["<|endoftext|>", ""]


def test_token_files_hold_what_was_written(spark, tokenizer_file, tmp_path):
    texts = odd_texts()
    path = f"file://{tmp_path}/tokens"
    index = token_files.write_token_files(documents(spark, texts).repartition(3), tokenizer_file, path)
    found = by_id(token_files.read_token_files(index, path))
    library = Tokenizer.from_file(tokenizer_file)
    for i, text in enumerate(texts):
        wanted = library.encode(text or "", add_special_tokens=False).ids + [0]
        assert np.frombuffer(found[i].ids, "<u4").tolist() == wanted
    some = token_files.read_token_files(index.where("doc_id in (4, 11)"), path)
    assert {r.doc_id: bytes(r.ids) for r in some.collect()} == {i: bytes(found[i].ids) for i in (4, 11)}
    order = sorted(found.values(), key=lambda r: (r.part, r.start))
    assert [r.doc_id for r in order] == list(range(len(texts)))


def test_damaged_frame_is_noticed(spark, tokenizer_file, tmp_path):
    path = f"file://{tmp_path}/tokens"
    index = token_files.write_token_files(documents(spark, ["some text here"]), tokenizer_file, path)
    file = tmp_path / "tokens/files" / index.first().file
    data = bytearray(file.read_bytes())
    data[-12] ^= 1  # in the seek table's checksum
    file.write_bytes(bytes(data))
    with pytest.raises(Exception, match="damaged"):
        token_files.read_token_files(index, path).collect()


def test_token_totals_follow_changes_and_repeated_batches(spark, tokenizer_file, tmp_path):
    root = f"file://{tmp_path}/totals"
    schema = "source string, lang string, text string, sign int"
    library = Tokenizer.from_file(tokenizer_file)
    size = lambda t: len(library.encode(t, add_special_tokens=False).ids)

    def commit(batch, rows):
        deltas = token_totals.token_deltas(spark.createDataFrame(rows, schema), tokenizer_file, "v1")
        return token_totals.commit_batch(root, batch, deltas)

    def totals():
        return {(r.source, r.lang): (r.documents, r.tokens) for r in token_totals.totals(spark, root).collect()}

    assert totals() == {}
    first = [("a", "en", "red stone", 1), ("a", "en", "blue", 1), (None, None, None, 1), ("b", "de", "weg", 1)]
    assert commit("one", first) and not commit("one", first)
    assert totals() == {("a", "en"): (2, size("red stone") + size("blue")), (None, None): (1, 0), ("b", "de"): (1, size("weg"))}
    assert commit("two", [("a", "en", "blue", -1), ("a", "en", "blue river cloud", 1), ("b", "de", "weg", -1)])
    assert totals() == {("a", "en"): (2, size("red stone") + size("blue river cloud")), (None, None): (1, 0)}


def test_exact_copies(spark):
    texts = odd_texts()
    found = by_id(exact_dedup.find_copies(documents(spark, texts)))
    groups: dict[str, list[int]] = {}
    for i, t in enumerate(texts):
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]", "", t or ""), []).append(i)
    for text, own in groups.items():
        best = min(own, key=lambda i: (-len(texts[i] or ""), i))
        for i in own:
            assert (found[i].keep_id, found[i].group_size, found[i].kept) == (best, len(own), i == best)
            assert found[i].text_sha256 == hashlib.sha256(text.encode()).hexdigest()
    assert exact_dedup.find_copies(documents(spark, [])).count() == 0


def test_exact_copies_without_ids(spark):
    rows = [(None, "red stone"), (None, "blue"), (None, "blue"), (7, "green"), (None, "green"), (8, "river"), (8, "river")]
    found = exact_dedup.find_copies(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    kept: dict[str, list[int | None]] = {}
    for r in found:
        kept.setdefault(r.text_sha256, []).extend([r.doc_id] if r.kept else [])
    named = {t: kept[hashlib.sha256(t.replace(" ", "").encode()).hexdigest()] for _, t in rows}
    assert named == {"red stone": [None], "blue": [None], "green": [7], "river": [8, 8]}
    assert len(found) == len(rows) and all(r.kept is not None for r in found)


def test_saturated_filter_changes_nothing(spark, monkeypatch):
    monkeypatch.setattr(exact_dedup, "MOST_SLOTS", 1 << 3)
    texts = [prose(i % 40, 20) for i in range(60)]
    found = exact_dedup.find_copies(documents(spark, texts)).collect()
    assert sorted(r.doc_id for r in found if r.kept) == list(range(40))


@pytest.mark.parametrize("sizes,count", [([5, 1, 1, 1, 9, 2, 2], 3), ([7], 4), ([1] * 30, 7), ([3, 8, 2, 6, 1, 1, 9, 4], 4)])
def test_shard_capacity_is_smallest(sizes, count):
    best = {(0, 0): 0}  # least largest run, by blocks and shards used
    for end in range(1, len(sizes) + 1):
        for k in range(1, count + 1):
            best[end, k] = min(max(best.get((a, k - 1), 10 ** 9), sum(sizes[a:end])) for a in range(end))
    cuts = shards.even_cuts(sizes, count)
    parts = [sum(sizes[a:b]) for a, b in zip([0, *cuts], cuts)]
    assert cuts[-1] == len(sizes) and len(cuts) <= count
    assert max(parts) == min(best[len(sizes), k] for k in range(1, count + 1))


def test_shards_keep_equal_texts_and_gapless_slots(spark, monkeypatch):
    monkeypatch.setattr(shards, "ROWS_PER_CELL", 5)
    texts = odd_texts() + [prose(5, 10)] * 40 + [prose(i, 30) for i in range(100)]
    found = by_id(shards.assign_shards(documents(spark, texts), 4))
    shard_of: dict[str, int] = {}
    slots: dict[int, list[int]] = {}
    for i, t in enumerate(texts):
        assert found[i].size == len((t or "").encode()) + 1
        assert shard_of.setdefault(t or "", found[i].shard) == found[i].shard
        slots.setdefault(found[i].shard, []).append(found[i].slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert shards.assign_shards(documents(spark, []), 4).count() == 0


@pytest.mark.parametrize("per_scan", [contamination.WINDOWS_PER_SCAN, 4])
def test_contamination_against_word_lists(spark, per_scan):
    item, short = prose(21, 20), "Silver river, garden."
    texts = odd_texts() + [prose(8, 30) + " " + item.upper() + " tail", "x " + short * 3, item[:len(item) // 2], "silverriver garden"]
    bench = spark.createDataFrame([(10, item), (9, short), (9, short), (8, None), (7, "!!"), (None, prose(22, 4))], "item_id int, text string")
    found = by_id(contamination.find_contamination(documents(spark, texts), bench, windows_per_scan=per_scan))
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    split = lambda t: word.findall(re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    for i, text in enumerate(texts):
        words, hit, items = split(text), set(), set()
        for name, t in ((10, item), (9, short)):
            own = split(t)
            for k in range(max(1, len(own) - 12)):
                w = own[k:k + 13]
                for at in range(len(words) - len(w) + 1):
                    if words[at:at + len(w)] == w:
                        hit.update(range(at, at + len(w)))
                        items.add(str(name))
        assert (found[i].n_words, found[i].n_hit, found[i]["items"]) == (len(words), len(hit), sorted(items))
        inside = [w for a, b in found[i].spans for w in split(text[a:b])]
        assert len(inside) == len(hit)
        assert found[i].contaminated == (len(hit) > 0 and 20 * len(hit) >= len(words))
    none = contamination.find_contamination(documents(spark, ["a b"]), bench.limit(0)).first()
    assert (none.n_words, none.n_hit) == (2, 0)


def word_sets(texts):
    out = []
    for t in texts:
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
        out.append({tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    return out


def components(sets, percent):
    root = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                old, new = max(root[i], root[j]), min(root[i], root[j])
                root = [new if r == old else r for r in root]
    return root


def edited(seed: int, text: str, edits: int) -> str:
    pick, words = random.Random(seed), text.split()
    for _ in range(edits):
        words[pick.randrange(len(words))] = f"w{pick.randrange(10 ** 6)}"
    return " ".join(words)


@pytest.mark.parametrize("block", [2000, 15])
def test_near_duplicates_equal_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(near_dedup, "BLOCK_TEXTS", block)
    base = prose(31, 150)
    texts = odd_texts() + [edited(i, base, i % 4) for i in range(60)] + [prose(i, 80) for i in range(40, 60)]
    found = by_id(near_dedup.near_duplicates(documents(spark, texts), percent=85))
    sets = word_sets(texts)
    assert [found[i].n_shingles for i in range(len(texts))] == [len(s) for s in sets]
    assert [found[i].component_id for i in range(len(texts))] == components(sets, 85)
    assert all(r.kept == (r.doc_id == r.component_id) for r in found.values())


def test_a_long_chain_of_loosely_linked_texts_is_one_component(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "BLOCK_TEXTS", 10)
    words = prose(77, 900).split()
    chain = [" ".join(words[i:i + 200]) for i in range(0, 600, 10)]  # only neighbours are similar enough
    texts = chain + [edited(i, chain[0], 40) for i in range(30)] + [edited(i, chain[30], 3) for i in range(30)]
    random.Random(8).shuffle(texts)
    found = by_id(near_dedup.near_duplicates(documents(spark, texts), percent=85))
    expected = components(word_sets(texts), 85)
    assert [found[i].component_id for i in range(len(texts))] == expected
    assert max(map(expected.count, expected)) >= 90


def test_near_duplicates_of_nothing(spark):
    assert near_dedup.near_duplicates(documents(spark, [])).count() == 0


def test_bayesian_bounds_rise_with_the_hashes():
    needed = near_dedup.least_matches(85, 1e-6)
    assert len(needed) == shingles.HASHES // near_dedup.BATCH and list(needed) == sorted(needed)
    assert needed[-1] < 0.85 * shingles.HASHES


def test_suffix_sort_finds_repeated_prefixes():
    pick = random.Random(3)
    raw = "".join(pick.choice("ab") for _ in range(400)) * 2 + "a" * 300 + "".join(pick.choice("abc") for _ in range(500))
    data, length = np.frombuffer(raw.encode(), np.uint8), 64
    starts = np.arange(len(raw) - length + 1)
    seen: dict[str, int] = {}
    for i in starts:
        seen[raw[i:i + length]] = seen.get(raw[i:i + length], 0) + 1
    assert suffix_sort.repeated(data, starts, length).tolist() == [seen[raw[i:i + length]] > 1 for i in starts]


@pytest.mark.parametrize("most", [10_000, 1])
def test_repeated_passages_against_all_strings(spark, monkeypatch, most):
    monkeypatch.setattr(repeated_passages, "MOST_STRETCHES", most)
    shared = prose(51, 45)
    texts = odd_texts() + [prose(60 + i, 30) + shared + prose(80 + i, 30) for i in range(12)] + [
        shared[:199], shared[5:204] + "é", prose(99, 20) + shared[:201]]
    raws = [(t or "").encode() for t in texts]
    places: dict[bytes, int] = {}
    for raw in raws:
        for i in range(len(raw) - 199):
            places[raw[i:i + 200]] = places.get(raw[i:i + 200], 0) + 1
    found = by_id(repeated_passages.remove_repeats(documents(spark, texts)))
    for i, raw in enumerate(raws):
        gone = np.zeros(len(raw) + 1, bool)
        for k in range(len(raw) - 199):
            if places[raw[k:k + 200]] > 1:
                gone[k:k + 200] = True
        assert found[i].n_bytes == len(raw)
        assert bytes(found[i].kept) == bytes(b for b, g in zip(raw, gone) if not g)
        assert [(s.first, s.end) for s in found[i].spans] == list(zip(*(x.tolist() for x in repeated_passages.runs(gone))))


def held_out_documents(spark, folder: str):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return docs, language.fold(docs.doc_id, 4) == 2


def test_language_on_held_out_rows(spark, sf_small):
    docs, held = held_out_documents(spark, sf_small.replace("sf0.001", "sf0.01"))
    found = language.identify(docs.where(held), language.train(docs.where(~held)))
    right = found.join(docs, "doc_id").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert right > 0.97


def test_language_of_odd_rows(spark):
    schema = "doc_id int, text string, lang string"
    rows = [(i, prose(i, 30), "en") for i in range(20)] + [(20 + i, "der weg und das haus über die brücke " * 3, "de") for i in range(9)]
    rows += [(40, None, "en"), (41, "text", None)]
    model = language.train(spark.createDataFrame(rows, schema))
    found = by_id(language.identify(spark.createDataFrame([(1, None), (2, "12 !!"), (3, prose(90, 20)), (4, "")], "doc_id int, text string"), model))
    assert [found[i].lang_pred for i in (1, 2, 3, 4)] == ["und", "und", "en", "und"]
    assert found[1].score == 0 and 0 <= found[3].score <= 1
    nothing = language.train(spark.createDataFrame([], schema))
    assert by_id(language.identify(spark.createDataFrame([(1, "abc")], "doc_id int, text string"), nothing))[1].lang_pred == "und"


def test_toxicity_sees_through_disguise(spark):
    """Made-up rows: every toxic one calls someone a 'blockhead'."""
    rows = [(i, prose(i, 40) + (" you blockhead" if i % 3 == 0 else ""), int(i % 3 == 0)) for i in range(120)]
    labelled = spark.createDataFrame(rows, "doc_id int, text string, toxic int")
    lexicon = toxicity.train(labelled.drop("toxic"), labelled.drop("text"))
    lexicon = toxicity.Lexicon(lexicon.weights, ("blockhead nail",), lexicon.slope, lexicon.offset)
    texts = ["What a BL0CKHEAD", "blоckheаd!", "b​lockhead", "use a blockhead nail", "a red stone", "", None]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    found = by_id(toxicity.score(df, lexicon))
    assert [found[i].score >= 0.5 for i in range(7)] == [True, True, True, False, False, False, False]


def test_harmless_phrases_are_learned(spark):
    """Made-up rows: 'blockhead' is an insult, but a 'blockhead nail' is hardware."""
    rows = [(i, f"{prose(i, 20)} you blockhead {prose(i + 1, 20)}", 1) for i in range(300)]
    rows += [(300 + i, prose(i, 40) + (f" blockhead nail {prose(i, 9)}" if i < 9 else ""), 0) for i in range(300)]
    labelled = spark.createDataFrame(rows, "doc_id int, text string, toxic int")
    lexicon = toxicity.train(labelled.drop("toxic"), labelled.drop("text"), exceptions=["blockhead screw"])
    assert lexicon.exceptions == ("blockhead screw", "blockhead nail")
    texts = ["a box of blockhead nail and blockhead screw items", "what a blockhead you are"]
    found = by_id(toxicity.score(documents(spark, texts), lexicon))
    assert found[0].score < 0.5 < found[1].score


def test_toxicity_learns_words_of_a_small_group(spark):
    """Made-up rows: of 1000 toxic texts 15 are in another language and share only their own insult."""
    rows = [(i, prose(i, 12) + (" zoquete" if i < 15 else " you blockhead" if i < 1000 else ""), int(i < 1000)) for i in range(3000)]
    labelled = spark.createDataFrame(rows, "doc_id int, text string, toxic int")
    lexicon = toxicity.train(labelled.drop("toxic"), labelled.drop("text"))
    df = spark.createDataFrame([(1, "river zoquete stone"), (2, "river stone")], "doc_id int, text string")
    found = by_id(toxicity.score(df, lexicon))
    assert found[1].score >= 0.5 > found[2].score


def test_toxicity_without_labels_scores_low(spark):
    """No label at all, and labels of which one is of a missing text."""
    df = spark.createDataFrame([(1, "any"), (2, None)], "doc_id int, text string")
    for labels in ([(1, None)], [(1, 0), (2, 1)]):
        lexicon = toxicity.train(df, spark.createDataFrame(labels, "doc_id int, toxic int"))
        assert toxicity.score(df, lexicon).first().score < 0.5


def test_vocabulary_signs_cover_all_bytes(tokenizer_file):
    with open(tokenizer_file, encoding="utf-8") as f:
        vocab = json.load(f)["model"]["vocab"]
    assert all(s in vocab for s in bpe.byte_signs().values()) and len(set(bpe.byte_signs().values())) == 256
