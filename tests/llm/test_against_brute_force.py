"""Each operator with an exact result, against a plain version on a small corpus with odd rows."""

import hashlib
import random
import re
import zlib
from collections import Counter

import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from roadmart.llm import byte_bpe, decontamination, line_dedup, near_dedup, quality_rules, sharding, token_counts, token_files
from roadmart.session import work_dir
from tests.llm.support import corpus, fold, frame, multiset, tokenizer


@pytest.fixture(scope="module")
def rows():
    return corpus()


@pytest.fixture(scope="module")
def docs(spark, rows):
    return frame(spark, rows)


def _near_groups(rows) -> tuple[list[frozenset], list[int]]:
    """The shingle set and the group of each row, from a comparison of all with all."""
    sets = []
    for row in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", fold(row[1]))
        sets.append(frozenset(tuple(words[k:k + 3]) for k in range(max(1, len(words) - 2))) if words else frozenset())
    group = list(range(len(rows)))
    for a in range(len(rows)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                group = [group[b] if g == group[a] else g for g in group]
    return sets, group


def test_near_duplicates(spark, rows, docs):
    sets, group = _near_groups(rows)
    want = []
    for k, row in enumerate(rows):
        ids = [r[0] for r, g in zip(rows, group) if g == group[k] and r[0] is not None] if sets[k] else [row[0]]
        smallest = min(ids, default=None)
        want.append((row[0], len(sets[k]), smallest, row[0] == smallest))
    got = near_dedup.near_duplicates(docs, shingle_words=3, percent=85).collect()
    assert multiset(got) == multiset(want)
    assert near_dedup.near_duplicates(docs.limit(0)).count() == 0


def test_near_duplicates_of_altered_copies_around_the_threshold(spark):
    """Altered copies of one text, of which many are linked with each other only, and many with none."""
    draw = random.Random(11)
    base = [f"w{k}" for k in range(120)]
    texts = []
    for k in range(300):
        words = list(base)
        for _ in range(draw.randint(2, 7)):
            words[draw.randrange(0, 120, 9)] = draw.choice(["x", "y", f"own{k}"])
        texts.append((k, " ".join(words)))
    _, group = _near_groups(texts)
    first = {g: k for k, g in reversed(list(enumerate(group)))}
    assert len(first) > 20 and max(Counter(group).values()) > 50
    got = near_dedup.near_duplicates(spark.createDataFrame(texts, "doc_id long, text string"), shingle_words=3, percent=85)
    assert {r.doc_id: r.component_id for r in got.collect()} == {k: first[g] for k, g in enumerate(group)}


def test_near_duplicates_find_every_link_of_a_chain(spark):
    """Each text shares enough with the next one only, and all of them lie in few buckets."""
    words = [f"w{k}" for k in range(400)]
    chain = [(k, " ".join(words[k * 4:k * 4 + 100])) for k in range(40)]
    got = near_dedup.near_duplicates(spark.createDataFrame(chain, "doc_id long, text string"), shingle_words=3, percent=85)
    assert {r.component_id for r in got.collect()} == {0}


def test_benchmark_hits(spark, rows, docs):
    text = {r[0]: r[1] for r in rows}
    passage = re.split(r"[^a-z]+", fold(text[10]))
    items = [(1, " ".join(passage[3:25]).upper()), (2, "Two, words"), (3, None), (4, "..."), (11, " ".join(passage[:12])),
             (5, "one"), (6, "words that occur nowhere in it at all or so we hope"), (None, "東京")]
    want = []
    pattern = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
    for row in rows:
        words, hit, found = re.findall(pattern, fold(row[1])), set(), set()
        for item_id, item in items:
            own = re.findall(pattern, fold(item))
            size = min(10, len(own))
            for at in range(len(own) - size + 1) if own else []:
                for k in range(len(words) - size + 1):
                    if words[k:k + size] == own[at:at + size]:
                        hit.update(range(k, k + size))
                        found.add(item_id)
        ids = ",".join(sorted(str(x) for x in found if x is not None))
        want.append((row[0], len(words), len(hit), len(found - {None}), hashlib.sha256(ids.encode()).hexdigest(), bool(hit)))
    assert sum(w[5] for w in want) >= 4
    bench = spark.createDataFrame(items, "item_id long, text string")
    assert multiset(decontamination.benchmark_hits(docs, bench).collect()) == multiset(want)
    assert not decontamination.benchmark_hits(docs, bench.limit(0)).where("contaminated").count()


def test_shards_have_equal_bytes_and_gapless_slots(spark, rows, docs):
    got = sharding.k_d_shards(docs.where("length(text) < 3000 or text is null"), shards=8).collect()
    assert multiset((r.doc_id, r.size, r.text_crc32) for r in got) == multiset(
        (r[0], len((r[1] or "").encode()) + 1, zlib.crc32((r[1] or "").encode())) for r in rows if len(r[1] or "") < 3000)
    sizes = Counter()
    for r in got:
        sizes[r.shard] += r.size
    assert sorted(sizes) == list(range(8))
    assert max(sizes.values()) - min(sizes.values()) <= 2 * max(r.size for r in got)
    assert sorted((r.shard, r.slot) for r in got) == [(s, k) for s in range(8) for k in range(sum(r.shard == s for r in got))]
    assert sharding.k_d_shards(docs.limit(0), shards=4).count() == 0


def test_shards_by_metadata(spark, rows, docs):
    """The first cut separates sources; nothing is lost, whatever the lengths."""
    axes = {"source": sharding.place_of(F.col("source")), "length": sharding.place_of_size(F.length(F.coalesce("text", F.lit(""))))}
    got = sharding.k_d_shards(docs, shards=4, axes=axes).collect()
    assert multiset((r.doc_id, r.size) for r in got) == multiset((r[0], len((r[1] or "").encode()) + 1) for r in rows)
    even = spark.range(800).selectExpr("id as doc_id", "concat('text', id % 90 + 10) as text", "if(id % 2 = 0, 'a', 'b') as source")
    halves = sharding.k_d_shards(even, shards=2, axes=axes).join(even, "doc_id").groupBy("shard").agg(F.count_distinct("source")).collect()
    assert [r[1] for r in halves] == [1, 1]


def test_shards_split_a_text_that_fills_most_of_the_table(spark):
    same = spark.range(1000).selectExpr("id as doc_id", "if(id % 10 = 0, concat('t', id), 'copy') as text")
    sizes = [r[1] for r in sharding.k_d_shards(same, target_bytes=500).groupBy("shard").sum("size").collect()]
    assert len(sizes) == 10 and max(sizes) - min(sizes) <= 10


def test_rule_counts(rows):
    for text in [r[1] for r in rows]:
        t = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", t)
        seen, repeated = set(), 0
        for line in t.split("\n"):
            if re.search(r"[^\x20\x09-\x0D]", line):
                repeated += line in seen
                seen.add(line)
        triples = Counter(tuple(words[k:k + 3]) for k in range(len(words) - 2))
        inside = {k + j for k in range(len(words) - 2) if triples[tuple(words[k:k + 3])] > 1 for j in range(3)}
        want = [len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", t)), repeated, len(inside)]
        assert quality_rules.rule_counts(text)[:5] == want, repr(t[:80])


def test_token_counts(rows, docs):
    library = Tokenizer.from_file(tokenizer("byte_bpe_50k.json"))
    want = [(r[0], len((r[1] or "").encode()), len(library.encode(r[1] or "", add_special_tokens=False).ids)) for r in rows]
    assert multiset(token_counts.count_tokens(docs, tokenizer("byte_bpe_50k.json")).collect()) == multiset(want)


def test_token_counts_without_common_units(rows, docs, monkeypatch):
    """The join alone gives the same counts as the units that every task knows."""
    want = token_counts.count_tokens(docs, tokenizer("byte_bpe_50k.json")).collect()
    monkeypatch.setattr(token_counts, "COMMON_UNITS", 3)
    assert multiset(token_counts.count_tokens(docs, tokenizer("byte_bpe_50k.json")).collect()) == multiset(want)


def test_byte_bpe_round_trip(rows, docs):
    path = tokenizer("byte_bpe_multi_50k.tiktoken")
    library = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT, mergeable_ranks=byte_bpe.read_ranks(path), special_tokens={})
    got = byte_bpe.decode(byte_bpe.encode(docs.select("doc_id", "text", "node"), path), path, step=7)
    assert got.columns == ["doc_id", "node", "token_ids", "text"]
    want = [(r[0], r[7], library.encode_ordinary(r[1] or ""), r[1] or "") for r in rows]
    assert multiset(got.collect()) == multiset(want)


def test_token_files_read_back(spark, rows, docs, monkeypatch):
    path, folder = tokenizer("word_bpe_49k.json"), work_dir(spark, "test-sequences")
    library = Tokenizer.from_file(path)
    start, want = 0, []
    for doc_id, text in sorted([(r[0], r[1]) for r in rows], key=lambda r: (r[0] is not None, r[0] or 0, r[1] is not None, r[1] or "")):
        ids = library.encode(text or "", add_special_tokens=False).ids + [1]
        want.append((doc_id, start, len(ids), zlib.crc32(b"".join(i.to_bytes(4, "little") for i in ids))))
        start += len(ids)
    files = token_files.write_sequences(docs, path, folder)
    assert multiset(token_files.read_token_documents(files, folder).collect()) == multiset(want)


def test_shared_lines(spark):
    page = [(k, f"own line number {k}\n All rights are reserved \nsite {k % 3} only line\n\nshort one", f"s{k % 6}") for k in range(12)]
    page += [(20, None, "s1"), (21, "", "s2"), (22, "All rights are reserved\nAll rights are reserved", None)]
    docs = spark.createDataFrame(page, "doc_id long, text string, source string")
    got = {r.doc_id: (r.text, r.n_lines_removed) for r in line_dedup.remove_shared_lines(docs, min_sites=6).collect()}
    assert got[0] == (page[0][1], 0)
    assert got[5] == ("own line number 5\nsite 2 only line\n\nshort one", 1)
    assert got[20] == (None, 0) and got[21] == ("", 0) and got[22] == ("", 2)
    assert line_dedup.remove_shared_lines(docs, min_sites=7).where("n_lines_removed > 0").count() == 0
    assert line_dedup.remove_shared_lines(docs.limit(0)).count() == 0


def test_shared_lines_keep_columns_of_any_name(spark, docs):
    names = ["id", "site", "text_key", "doc", "cut", "_cut", "place", "line", "cut_id"]
    wide = docs.drop("id", "word", "node").withColumns({name: F.lit(name) for name in names})
    got = line_dedup.remove_shared_lines(wide, min_sites=2, min_words=1)
    assert got.columns == [*wide.columns, "n_lines_removed"]
    assert got.where("n_lines_removed > 0").count() > 0
    plain = line_dedup.remove_shared_lines(docs, min_sites=2, min_words=1).select("doc_id", "text", "n_lines_removed")
    assert multiset(got.select("doc_id", "text", "n_lines_removed", *names).collect()) == multiset(
        (*r, *names) for r in plain.collect())
