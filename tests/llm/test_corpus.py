"""Corpus operators against brute-force versions, on small documents made up here with odd rows among them."""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib
from collections import Counter, defaultdict
from datetime import date

import numpy as np
import pytest
from tokenizers import Tokenizer, models, pre_tokenizers

from ledgerline.llm import contamination, packing, payloads, repeats, sharding, simhash, spans, url_lists, viterbi
from ledgerline.llm.components import connected_components
from ledgerline.llm.tokens import WordTokenizer
from ledgerline.session import work_dir

WORDS = "amber basin cedar delta ember flint grove haven inlet jetty knoll ledge marsh north ocean prairie quarry ridge shore tundra".split()
WORD_FILE, PIECE_FILE = (os.path.join(os.environ["TOKENIZER_DIR"], f) for f in ("word_bpe_49k.json", "piece_bpe_32k.model"))
SCHEMA = "doc_id long, text string, _doc string, n_removed int, shard int, term string"


def prose(seed: int, sentences: int) -> str:
    pick = random.Random(seed)
    return " ".join(" ".join(pick.choices(WORDS, k=pick.randint(5, 14))).capitalize() + f" {seed}." for _ in range(sentences))


PASSAGE = prose(999, 8)
TEXTS = {i: prose(i, 12) for i in range(40)} | {
    40: None, 41: "", 42: " \n\t ", 43: "short", 44: prose(3, 12), 45: prose(3, 12).replace("cedar", "birch", 1), 46: "tick " * 300,
    47: prose(50, 4) + " " + PASSAGE + " " + prose(51, 4), 48: prose(52, 3) + "\n" + PASSAGE, 49: PASSAGE, 50: "É ñandú – " + prose(60, 3),
    51: prose(61, 900), 52: "a <|endoftext|> b", 53: "x" * 2_000, 54: prose(3, 12),
}


@pytest.fixture(scope="module")
def docs(spark):
    """Extra columns carry names that the operators use themselves."""
    return spark.createDataFrame([(i, t, "x", 7, 7, "y") for i, t in TEXTS.items()], SCHEMA).repartition(5).cache()


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def rows(df, key="doc_id"):
    return {r[key]: r for r in df.collect()}


def test_components(spark):
    pairs = [(i, i + 1) for i in range(30)] + [(50, 60), (60, 70), (50, 50), (None, 3), (70, 50), (80, 81)]
    found = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(pairs, "a long, b long")).collect()}
    assert found == {**{i: 0 for i in range(31)}, 50: 50, 60: 50, 70: 50, 80: 80, 81: 80}


def test_near_duplicates(spark, docs, none):
    found = rows(simhash.near_duplicates(docs))
    bits = {i: int(r["fingerprint"], 16) for i, r in found.items()}
    assert bits[40] == bits[41] == bits[42] == 0 and bits[3] == bits[44]
    group = {i: i for i in bits}
    for _ in bits:
        group = {i: min(group[j] for j in bits if (bits[i] ^ bits[j]).bit_count() <= 3) for i in bits}
    assert {i: r["component_id"] for i, r in found.items()} == group
    kept = simhash.without_near_duplicates(docs)
    assert kept.columns == docs.columns and set(rows(kept)) == set(group.values())
    assert simhash.near_duplicates(none).count() == 0


def test_links_find_all_pairs_within_three_bits(spark):
    pick = random.Random(1)
    prints = {pick.getrandbits(64) for _ in range(60)}
    for x in list(prints):
        for flips in (1, 2, 3, 4):
            prints.add(x ^ sum(1 << b for b in pick.sample(range(64), flips)))
    prints = sorted(prints)
    nodes = spark.createDataFrame([(i, x - (1 << 64) if x >> 63 else x) for i, x in enumerate(prints)], "node long, bits long")
    expected = {(i, j) for i, x in enumerate(prints) for j, y in enumerate(prints[:i]) if (x ^ y).bit_count() <= 3}
    assert {(r["b"], r["a"]) for r in simhash.links(nodes).collect()} == expected


def test_repeated_spans(docs, none):
    found = rows(spans.remove_repeated_spans(docs))
    assert set(found) == set(TEXTS)
    assert found[44]["text"].strip() == "" and found[3]["text"] == TEXTS[3]
    assert found[47]["text"] == TEXTS[47] and len(found[49]["text"]) < 5
    assert found[48]["text"].strip() == prose(52, 3)
    assert found[40]["text"] is None and found[41]["text"] == "" and found[0]["n_removed"] == 0
    assert all(len(t or "") - len(found[i]["text"] or "") == found[i]["n_removed"] for i, t in TEXTS.items())
    assert spans.remove_repeated_spans(none).count() == 0


def test_repeated_passages_go_from_first_to_last_word(spark, docs):
    """Every word in a run of 20 that an earlier place holds, wherever sentences begin or end around it."""
    plain = " ".join(random.Random(5).choices([f"{w}{i}" for w in WORDS for i in range(9)], k=90))
    more = {100: f"{prose(70, 3)} {PASSAGE} {prose(71, 2)}", 101: f"{prose(72, 2)} then they said {PASSAGE} and left. {prose(73, 2)}",
            102: f"one two {plain} three", 103: f"Four. {plain} five six", 104: " ".join(plain.split()[30:50]), 105: " ".join(plain.split()[30:49])}
    texts = TEXTS | more
    split = {i: (t or "").split() for i, t in texts.items()}
    first, gone = {}, {i: set() for i in texts}
    for i, words in sorted(split.items()):
        for k in range(len(words) - 19):
            doc, at = first.setdefault(tuple(words[k: k + 20]), (i, k))
            if (doc, at) != (i, k):
                gone[i] |= set(range(max(k, at + 20) if doc == i else k, k + 20))
    added = spark.createDataFrame([(i, t, "x", 7, 7, "y") for i, t in more.items()], SCHEMA)
    for i, r in rows(spans.remove_repeated_spans(docs.union(added))).items():
        assert (r["text"] or "").split() == [w for k, w in enumerate(split[i]) if k not in gone[i]], i
        assert r["n_spans"] == sum(k - 1 not in gone[i] for k in gone[i]), i
    assert gone[101] >= set(range(len(f"{prose(72, 2)} then they said".split()), len(f"{prose(72, 2)} then they said {PASSAGE}".split())))
    assert len(gone[103]) == 90 and len(gone[104]) == 20 and not gone[105]


@pytest.mark.parametrize("length", [40, 400])
def test_repeated_bytes(docs, none, length):
    data = {i: (t or "").encode() for i, t in TEXTS.items()}
    times = Counter(b[k: k + length] for b in data.values() for k in range(len(b) - length + 1))
    for i, r in rows(repeats.remove_repeated_bytes(docs, length)).items():
        gone = np.zeros(len(data[i]) + 1, bool)
        for k in range(len(data[i]) - length + 1):
            if times[data[i][k: k + length]] > 1:
                gone[k: k + length] = True
        kept = bytes(b for b, g in zip(data[i], gone) if not g)
        runs = int((np.diff(gone.astype(int)) == 1).sum()) + int(gone[0])
        assert (bytes(r["kept"]), r["n_removed"], r["n_spans"]) == (kept, int(gone.sum()), runs), i
    assert repeats.remove_repeated_bytes(none).count() == 0


def test_contamination(spark, docs, none):
    items = [(1, TEXTS[5]), (2, "short"), (3, None), (4, ""), (5, " ".join(TEXTS[7].split()[10:24]).upper()), (5, "short"), (6, "Never seen words here"), (7, "ñandú")]
    bench = spark.createDataFrame(items, "item_id long, text string")
    find = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    words = lambda t: find.findall((t or "").translate({c: c + 32 for c in range(65, 91)}))
    windows = defaultdict(set)
    for item, text in items:
        for k in range(max(1, len(w) - 12)) if (w := words(text)) else []:
            windows[tuple(w[k: k + 13])].add(str(item))
    found = rows(contamination.contamination(docs, bench))
    for i, text in TEXTS.items():
        w, hit, names = words(text), set(), set()
        for n in {len(x) for x in windows}:
            for k in range(len(w) - n + 1):
                if named := windows.get(tuple(w[k: k + n])):
                    hit |= set(range(k, k + n))
                    names |= named
        r = found[i]
        assert (r["n_words"], r["n_hit"], r["item_ids"], r["contaminated"]) == (len(w), len(hit), sorted(names), bool(hit) and 20 * len(hit) >= len(w)), i
    assert set(rows(contamination.without_contaminated(docs, bench))) == {i for i, r in found.items() if not r["contaminated"]}
    assert contamination.contamination(none, bench).count() == 0
    assert contamination.contamination(docs, none.selectExpr("doc_id as item_id", "text")).where("n_hit > 0").count() == 0


def test_proximity_matches(spark):
    texts = {1: "one red two fox three", 2: "fox and much more between it and red", 3: "red", 4: "red " * 50 + "fox", 5: "fox red", 6: None}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    wanted = contamination.phrases(spark.createDataFrame([(1, "red fox"), (2, "unseen fox")], "item_id long, text string"))
    index = contamination.build_index(docs, wanted.selectExpr("explode(terms) as term"))
    ranked = contamination.by_rarity(index, wanted)
    assert [(r["term"], r["at"]) for r in ranked.orderBy("rank").collect()] == [("fox", 1), ("red", 0)]
    assert sorted(r["doc_id"] for r in contamination.proximity_matches(index, ranked, slop=1).collect()) == [1, 4, 5]
    assert [(r["doc_id"], r["start"]) for r in contamination.exact_matches(index, ranked).collect()] == [(4, 49)]


def test_word_tokenizer_matches_the_library():
    words, library = WordTokenizer(WORD_FILE), Tokenizer.from_file(WORD_FILE)
    texts = [*TEXTS.values(), "ΣΑΣ İx ﬁ é", "<|ENDOFTEXT|>x", "\x00\x01\x1cy　z can't 12a", "a, b. ,. . x.. .",
             "J\u030c T\u0308 e\u0301. stop!! it's 'S (x) [y]; z'"]
    pick = random.Random(4)
    texts += ["".join(pick.choices("abJTéßñσΣж's.,!( )\u0301\u030c\n\t19<|", k=30)) for _ in range(500)]
    for text, ids in zip(texts, words.encode_all(texts)):
        assert ids.tolist() == library.encode(text or "", add_special_tokens=False).ids


def test_payload_round_trip(spark, docs):
    folder, library = work_dir(spark, "payload-test"), Tokenizer.from_file(WORD_FILE)
    places = payloads.write_payloads(docs, WORD_FILE, folder)
    index = payloads.build_index(places, folder)
    strange = spark.createDataFrame([(i,) for i in [*TEXTS, -5, 10**12, None]], "doc_id long")
    found = payloads.look_up(strange, index)
    read = rows(payloads.with_starts(payloads.read_payloads(found, WORD_FILE, folder, with_ids=True), places))
    at = 0
    assert set(read) == set(TEXTS)
    for i in sorted(TEXTS):
        ids = [*library.encode(TEXTS[i] or "", add_special_tokens=False).ids, 1]
        assert (read[i]["start"], list(read[i]["ids"]), read[i]["ids_crc32"]) == (at, ids, zlib.crc32(np.array(ids, "<u4").tobytes()))
        at += len(ids)


def test_perfect_hash_is_minimal():
    keys = np.random.default_rng(3).choice(10**12, 5_000, replace=False) - 5 * 10**11
    assert sorted(payloads.find_numbers(keys, *payloads.build_hash(keys)).tolist()) == list(range(5_000))


def test_packing(spark, docs, none):
    library = Tokenizer.from_file(WORD_FILE)
    pieces = packing.token_pieces(docs, WORD_FILE, limit=128)
    assert pieces.count() == sum(-(-(len(library.encode(t or "", add_special_tokens=False).ids) + 1) // 128) for t in TEXTS.values())
    packed = packing.pack_best_fit(pieces, limit=128, task_items=20)
    assert sorted(packed.select(pieces.columns).collect()) == sorted(pieces.collect())
    filled = defaultdict(int)
    for r in sorted(packed.collect(), key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == filled[r["sequence_id"]]
        filled[r["sequence_id"]] += r["length"]
    assert max(filled.values()) <= 128 and len(filled) <= 1.02 * sum(filled.values()) / 128 + 1
    assert packing.pack_best_fit(packing.token_pieces(none, WORD_FILE)).count() == 0


def test_packing_long_pieces_leaves_little_to_the_last_task(spark, monkeypatch):
    """Pieces over half a sequence can't share one, so most stay underfull; the few short ones still find room."""
    merge, shares = packing._merge_bins, []

    def merge_and_note(bins, *more):
        shares.append(bins.count() / bins.rdd.getNumPartitions())
        return merge(bins, *more)

    monkeypatch.setattr(packing, "_merge_bins", merge_and_note)
    lengths = [70 + i % 50 for i in range(3_000)] + [20] * 30
    pieces = spark.createDataFrame(list(enumerate(lengths)), "doc_id long, length long")
    packed = packing.pack_best_fit(pieces, limit=128, task_items=200).collect()
    assert sorted((r["doc_id"], r["length"]) for r in packed) == list(enumerate(lengths))
    assert len({r["sequence_id"] for r in packed}) == 3_000
    assert len(shares) == 3 and shares[-1] <= 200


def test_unigram_counts_match_the_library(docs, none):
    pieces = viterbi.read_pieces(PIECE_FILE)
    entries = [("<unk>", min(pieces.values())), *pieces.items(), *[(f"<0x{i:02X}>", min(pieces.values())) for i in range(256)]]
    library = Tokenizer(models.Unigram(entries, 0, True))
    library.pre_tokenizer = pre_tokenizers.Metaspace(prepend_scheme="always", split=False)
    found = rows(viterbi.token_counts(docs, PIECE_FILE))
    assert {i: r["n_tokens"] for i, r in found.items()} == {i: len(library.encode(t or "").ids) for i, t in TEXTS.items()}
    assert viterbi.token_counts(none, PIECE_FILE).count() == 0
    count = viterbi.unigram_counter(PIECE_FILE).count
    for text in ["def f(x):\n    if x:\n        return  x", " " * 17, "  a", " a", "a  ", "a ", "▁a", "a" + " " * 40 + "b   c", " \n  \n"]:
        assert count(text) == len(library.encode(text).ids), text
    assert count(" " * 16) == 1


def test_equal_scores_keep_the_longer_piece():
    counter = viterbi.UnigramCounter({"▁": 0.0, "a": -1.0, "b": -1.0, "ab": -2.0, "é": -1.0})
    assert counter.count("ab") == 2 and counter.count("aü") == 4 and counter.count("  ") == 2


def test_shards(spark, none):
    texts = [(i, f"t{i}") for i in range(300)] + [(1_000 + i, "hot") for i in range(200)] + [(2_000 + i, f"pair{i // 2}") for i in range(100)] + [(None, "n"), (None, "n")]
    docs = spark.createDataFrame([(i, t, 9) for i, t in texts], "doc_id long, group string, slot int").repartition(6)
    placed = sharding.balanced_shards(docs, docs.select("doc_id", "group"), shards=7).cache()
    slots = defaultdict(list)
    for r in placed.collect():
        slots[r["shard"]].append(r["slot"])
    assert all(sorted(s) == list(range(len(s))) for s in slots.values()) and sum(map(len, slots.values())) == len(texts)
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    cut = {r["group"]: r["shards"] for r in sharding.cut_groups(placed, docs.select("doc_id", "group")).collect()}
    assert len(cut) <= 6 and cut["hot"] <= 4
    assert sharding.balanced_shards(none, none.selectExpr("doc_id", "text as group")).count() == 0


def test_url_lists(spark):
    changes = spark.createDataFrame([
        ("bad.example", date(2024, 1, 10), True), ("bad.example", date(2024, 2, 10), False), ("bad.example", date(2024, 3, 10), True),
        ("Site.example/ads", date(2024, 1, 1), True), ("twice.example", date(2024, 1, 1), False), ("twice.example", date(2024, 1, 1), True),
        (None, date(2024, 1, 1), True)], "entry string, day date, listed boolean")
    cases = [("http://www.BAD.example:80/x?q", date(2024, 1, 10), "bad.example"), ("http://bad.example", date(2024, 1, 9), None),
             ("http://bad.example", date(2024, 2, 10), None), ("http://u@bad.example/#f", date(2025, 1, 1), "bad.example"),
             ("https://site.example/ads/1", date(2024, 5, 1), "site.example/ads"), ("https://site.example/adsl", date(2024, 5, 1), None),
             ("http://notbad.example", date(2024, 1, 20), None), ("twice.example", date(2024, 1, 1), "twice.example"),
             (None, date(2024, 1, 20), None), ("", date(2024, 1, 20), None), ("http://bad.example", None, None)]
    captures = spark.createDataFrame([(i, u, d, "x") for i, (u, d, _) in enumerate(cases)], "page_id long, url string, fetched date, entry string")
    found = rows(url_lists.filter_captures(captures.union(captures.limit(1)), changes), "page_id")
    assert {i: r["entry"] for i, r in found.items()} == {i: e for i, (_, _, e) in enumerate(cases)}
    assert all(r["blocked"] == (r["entry"] is not None) for r in found.values())


def test_digest_columns(spark, docs):
    """The digest of what is left is that of the kept bytes."""
    kept = repeats.remove_repeated_bytes(docs).selectExpr("kept", "sha2(kept, 256) as digest").first()
    assert kept["digest"] == hashlib.sha256(bytes(kept["kept"])).hexdigest()


def test_near_duplicates_are_found_without_broadcasts(spark):
    """Small inputs too: what is broadcast passes through the driver, and here it would grow with the documents."""
    from ledgerline.llm import components
    docs = spark.createDataFrame([(i, f"made up text number {i // 2}") for i in range(20)], "doc_id long, text string")
    nodes = simhash.fingerprints(docs).withColumnRenamed("doc_id", "node")
    edges = spark.createDataFrame([(2, 1), (3, 2)], "u long, v long")
    for df in (simhash.near_duplicates(docs), simhash.links(nodes), components._with_least_neighbour(edges)):
        df.collect()
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin" in plan and "Broadcast" not in plan
