"""Quality rules, repeated lines, near duplicates and decontamination against brute force."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest
import xxhash

from storelens.llm import decontamination, near_duplicates, quality_rules, repeated_lines

WORDS = "alpha beta gamma delta epsilon zeta eta theta iota kappa Lambda MU été 日本 x1 42".split()


@pytest.fixture(scope="module")
def texts():
    """Texts made up for these tests: odd ones first, then random ones with shared passages."""
    rnd = random.Random(4)
    sentence = lambda n: " ".join(rnd.choice(WORDS) for _ in range(n))
    shared = [sentence(rnd.randint(3, 30)) for _ in range(12)]
    out = [None, "", " \n\t ", "one", "# $ %", "a b c d e " * 40, "\n".join(["same line here"] * 5), sentence(9000)]
    for _ in range(120):
        lines = [sentence(rnd.randint(0, 25)) for _ in range(rnd.randint(1, 8))]
        at, start = rnd.randint(0, len(lines)), rnd.randint(0, 8)
        lines[at:at] = shared[start:start + rnd.randint(0, 4)]
        out.append(rnd.choice(["\n", " \n", "\n\n"]).join(lines))
    out += [out[20], out[20] + " more", out[30].replace("alpha", "beta", 1), out[31] + " end"]
    return out


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, "row") for i, t in enumerate(texts)] + [(None, "no id " * 12, "row"), (20, texts[20], "row"), (21, "other text", "row")]
    return spark.createDataFrame(rows, "doc_id long, text string, n_words string").repartition(5)


def test_quality_measures(docs):
    for row in quality_rules.rule_ledger(docs).join(docs.select("doc_id", "text"), "doc_id").collect():
        if row.doc_id in (20, 21):
            continue
        words = [w for w in re.split("[ \t-\r]+", row.text or "") if w]
        windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
        count = Counter(windows)
        repeated = {i + k for i, w in enumerate(windows) if count[w] > 1 for k in range(5)}
        lines = [line for line in (row.text or "").split("\n") if line.strip(" \t\n\r\x0b\x0c")]
        assert row.n_words == len(words) and row.word_chars == sum(map(len, words))
        assert row.n_repeat_words == len(repeated), row.text[:80]
        assert row.n_dup_lines == len(lines) - len(set(lines))
        assert row.n_symbols == sum(c in "#*$%&|<>" for c in row.text or "")
        assert bool(row.failed_rules & 1) == (len(words) < 10)


def test_policies_and_ablation(docs):
    kept = quality_rules.keep_good_documents(docs, "base")
    assert kept.columns == docs.columns and kept.where("text = 'one' or text is null").isEmpty()
    ledger = quality_rules.rule_ledger(docs)
    bits = [r.failed_rules for r in ledger.collect()]
    mask = quality_rules.policy_mask("v1")
    for row in quality_rules.ablation(ledger, "v1").collect():
        bit = 1 << list(quality_rules.RULES).index(row.rule)
        assert row.n_failed == sum(b & bit > 0 for b in bits)
        assert row.n_alone == sum(b & mask == bit for b in bits)


def test_repeated_lines(spark, texts):
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, line int").repartition(4)
    got = {r.doc_id: r.text for r in repeated_lines.remove_repeated_lines(docs).collect()}
    first, windows = {}, {}
    for i, text in enumerate(texts):
        lines = [(n, line.strip()) for n, line in enumerate((text or "").split("\n")) if line.strip()]
        windows[i] = [(tuple(s for _, s in lines[k:k + 3]), [n for n, _ in lines[k:k + 3]]) for k in range(max(len(lines) - 2, min(len(lines), 1)))]
        for key, at in windows[i]:
            first.setdefault(key, (i, at[0]))
    for i, text in enumerate(texts):
        gone = {n for key, at in windows[i] if first[key] < (i, at[0]) for n in at}
        want = text if not gone else "\n".join(line for n, line in enumerate(text.split("\n")) if n not in gone)
        assert got[i] == want, i
    assert any(got[i] != t for i, t in enumerate(texts))


def test_short_copies(spark):
    """Texts of one or two lines go if an earlier text is the same; a line inside a longer text stays."""
    texts = ["one long line", " one long line\n\n", "a\nb", "a\n \nb", "b", "a\nb\nc", "one long line\nb\nc"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.text.strip() for r in repeated_lines.remove_repeated_lines(docs).collect()}
    assert got == {0: texts[0], 1: "", 2: texts[2], 3: "", 4: "b", 5: texts[5], 6: texts[6]}


def brute_fingerprint(text):
    words = re.findall("[^ \t-\r]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates(docs):
    rows = docs.collect()
    prints = [brute_fingerprint(r.text) for r in rows]
    group = list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= 2 and group[i] != group[j]:
                group = [group[j] if g == group[i] else g for g in group]
    smallest = {g: min((r.doc_id for r, h in zip(rows, group) if h == g and r.doc_id is not None), default=None) for g in group}
    want = Counter((r.doc_id, p, smallest[g]) for r, p, g in zip(rows, prints, group))
    got = near_duplicates.group_near_duplicates(docs).collect()
    assert Counter((r.doc_id, r.fingerprint % 2**64, r.component_id) for r in got) == want
    kept = near_duplicates.keep_one_of_each_group(docs)
    assert kept.columns == docs.columns and kept.count() == len(set(group))


@pytest.mark.parametrize("crowded", [0, 3, 10**6])
def test_links_join_all_close_fingerprints(spark, crowded):
    rnd = random.Random(crowded)
    seeds = [rnd.getrandbits(64) for _ in range(6)] + [0, 2**64 - 1]
    prints = {s ^ sum(1 << b for b in rnd.sample(range(64), rnd.randint(0, 4))) for s in seeds for _ in range(25)}
    signed = {p - 2**64 if p >= 2**63 else p for p in prints}
    links = near_duplicates.link_fingerprints(spark.createDataFrame([(p,) for p in signed], "fingerprint long"), crowded)

    def components(pairs):
        label = {p: p for p in signed}
        for a, b in pairs:
            low, high = sorted((label[a], label[b]))
            label = {p: low if x == high else x for p, x in label.items()}
        return label
    found = [(r.source, r.target) for r in links.collect()]
    close = [(a, b) for a in signed for b in signed if a < b and ((a ^ b) % 2**64).bit_count() <= 2]
    assert all(((a ^ b) % 2**64).bit_count() <= 2 for a, b in found)
    assert components(found) == components(close)


@pytest.mark.parametrize("block_chars", [8_000_000, 300])
def test_benchmark_passages(spark, docs, texts, block_chars):
    items = [("a", " ".join(texts[20].split()[3:40])), ("b", "no, ID!"), ("c", None), ("d", ""), (None, texts[25]),
             ("e", texts[25]), ("e", "Theta iota kappa"), ("f", texts[7][500:900])]
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    word = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")
    split = lambda t: word.findall(re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    rows = docs.collect()
    want = Counter()
    for row in rows:
        words, hit, found = split(row.text), set(), set()
        for item, text in items:
            own = split(text)
            width = min(10, len(own))
            windows = {tuple(own[i:i + width]) for i in range(len(own) - width + 1)} if own else set()
            at = [i for i in range(len(words) - width + 1) if tuple(words[i:i + width]) in windows]
            hit |= {i + k for i in at for k in range(width)}
            found |= {item} if at and item else set()
        want[row.doc_id, len(words), len(hit), tuple(sorted(found))] += 1
    got = decontamination.find_benchmark_passages(docs, benchmark, block_chars=block_chars).collect()
    assert Counter((r.doc_id, r.n_words, sum(p.after - p.first for p in r.passages), tuple(r.item_ids)) for r in got) == want
    clean = decontamination.remove_benchmark_passages(docs, benchmark, block_chars=block_chars)
    assert clean.columns == docs.columns and clean.count() == sum(n for (_, _, hits, _), n in want.items() if not hits)


def test_cut_passages(spark):
    docs = spark.createDataFrame([(1, "Keep this. One two, THREE! And this."), (2, "one two four"), (3, None)], "doc_id int, text string")
    benchmark = spark.createDataFrame([("q", "one two three")], "item_id string, text string")
    cut = decontamination.remove_benchmark_passages(docs, benchmark, cut=True)
    assert {r.doc_id: r.text for r in cut.collect()} == {1: "Keep this. ! And this.", 2: "one two four", 3: None}


def test_empty_tables(spark, docs):
    none = docs.where("false")
    benchmark = spark.createDataFrame([], "item_id string, text string")
    assert quality_rules.rule_ledger(none).isEmpty()
    assert repeated_lines.remove_repeated_lines(none).isEmpty()
    assert near_duplicates.group_near_duplicates(none).isEmpty()
    assert decontamination.find_benchmark_passages(none, benchmark).isEmpty()
    assert decontamination.remove_benchmark_passages(docs, benchmark).count() == docs.count()


