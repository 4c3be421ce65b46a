"""Document operators against plain versions on small made-up rows, odd ones included."""

import hashlib
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from quaystar.llm.chunk_recipes import drop_exact_copies, exact_copies, with_chunks
from quaystar.llm.encoding import TextEncoder
from quaystar.llm.line_rules import apply_line_rules, line_verdicts
from quaystar.llm.mixing import mix_sources, mixed_documents
from quaystar.llm.near_copies import drop_near_copies, near_copies
from quaystar.llm.packing import document_pieces, pack_documents, packing_plan, whole_ids
from quaystar.llm.queries import vocabulary
from quaystar.llm.token_counts import MergeCounter, count_tokens
from quaystar.llm.token_files import compress, expand, read_token_files, write_token_files

SCHEMA = "doc_id long, text string, source string, taken string, _doc int, size int"
WORD = re.compile("[^\x20\x09-\x0D]+")


def prose(seed: int, n: int) -> str:
    r = random.Random(seed)
    words = ["".join(r.choice("abcdefgéü") for _ in range(r.randint(1, 7))) for _ in range(max(3, n // 2))]
    return "".join(r.choice(words) + r.choice([" ", " ", " ", ", ", ".\n"]) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    """Made-up texts: null, empty, blank, very long, ties, copies, control strings, and repeated rows."""
    texts = [None, "", " \n\t ", "one", "two words", "Two words", "two  words", "a b c d", prose(1, 40_000),
             "<|endoftext|> x <|ENDOFTEXT|>", "x " * 300, "Σ İ é. it's 3.14\n" * 9]
    texts += [prose(i, 120) for i in range(2, 30)]
    texts += [texts[20], texts[20].replace(" ", "\n"), texts[20] + " end", texts[21].upper(), texts[21] + " tail of it"]
    out = [(i, t, ["s1", "s2", None][i % 3], "clash", 1, None) for i, t in enumerate(texts)]
    return out + [out[25], (None, "no id", "s1", None, None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_line_measures_match_plain_code(docs, rows):
    def plain(text):
        text = text or ""
        words, seen, repeated = WORD.findall(text), set(), 0
        for line in text.split("\n"):
            if WORD.search(line):
                repeated += line in seen
                seen.add(line)
        windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
        counts = Counter(windows)
        covered = {i + k for i, w in enumerate(windows) if counts[w] > 1 for k in range(3)}
        return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), repeated, len(covered)

    got = sorted((r.doc_id if r.doc_id is not None else -1, r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words)
                 for r in line_verdicts(docs).collect())
    assert got == sorted((r[0] if r[0] is not None else -1, *plain(r[1])) for r in rows)


def test_lines_that_a_host_repeats_are_removed(spark):
    notice = "All rights reserved by the people of this page"
    own = [prose(i, 80).replace("\n", " ") for i in range(40)]
    made = [(i, f"{own[i]}\n  {notice.upper()}", "h", None, None, None) for i in range(30)]
    made += [(40, f"{notice}\n{own[31][:120]}\n{notice}", "h", None, None, None), (41, f"{own[32]}\n{notice}", "other", None, None, None)]
    # Copies of one text do not make its lines boilerplate.
    made += [(100 + i, own[33], "h", None, None, None) for i in range(30)]
    kept = {r.doc_id: r.text for r in apply_line_rules(spark.createDataFrame(made, SCHEMA)).collect()}
    assert kept[3] == own[3] and kept[41].endswith(notice) and kept[105] == own[33]
    assert 40 not in kept and len(kept) == 61


def test_copies_and_large_hosts_do_not_hide_repeated_lines(spark):
    notice = "All rights reserved by the people of this page"
    own = [prose(i, 70).replace("\n", " ") for i in range(600)]
    made = [(i, f"{own[i]}\n{notice}", "copied") for i in range(30)] + [(1000 + i, own[30], "copied") for i in range(400)]
    made += [(2000 + i, f"{own[i]}\n{notice}" if i < 45 else own[i], "large") for i in range(600)]
    docs = spark.createDataFrame(made, "doc_id long, text string, source string")
    kept = apply_line_rules(docs).collect()
    assert {"copied", "large"} == {r.source for r in kept}
    assert not [r.doc_id for r in kept if notice in r.text]


def test_quality_rules_judge_every_row(spark):
    good, other = (prose(i, 90) for i in (60, 61))
    made = [(None, good), (None, "short"), (None, "again and again " * 40), (1, other), (1, "short"), (1, "short"), (2, None)]
    docs = spark.createDataFrame([(i, text, None) for i, text in made], "doc_id long, text string, source string")
    assert sorted((r.doc_id or 0, r.text) for r in apply_line_rules(docs).collect()) == [(0, good), (1, other)]


def test_short_lines_of_a_large_host_stay(spark):
    own = [prose(i, 70).replace("\n", " ") for i in range(600)]
    docs = spark.createDataFrame([(i, f"In short\n{own[i]}" if i < 50 else own[i], "h") for i in range(600)], "doc_id long, text string, source string")
    assert apply_line_rules(docs).filter("text like 'In short%'").count() == 50


def test_mix_reaches_each_target_exactly(docs, rows):
    got = mix_sources(docs).collect()
    assert len(got) == len(rows)
    total = sum(r["size"] for r in got)
    sources = {r.source: (r.source_size, r.target) for r in got}
    assert sum(t for _, t in sources.values()) == pytest.approx(1.5 * total)
    for source, (size, target) in sources.items():
        assert target <= 2 * size
        assert sum(r.taken for r in got if r.source == source) == round(target)
    assert all(0 <= r.taken <= 2 * r["size"] for r in got)
    # Full sources stay at their cap and the others share the rest 3 : 1 : 2.
    level = {s: t / w for (s, (_, t)), w in zip(sorted(sources.items(), key=lambda x: (x[0] is None, x[0])), (3, 1, 2))}
    assert len({round(x, 6) for s, x in level.items() if sources[s][1] < 2 * sources[s][0]}) <= 1
    assert {(r.doc_id, r.taken) for r in got} == {(r.doc_id, r.taken) for r in mix_sources(docs.repartition(5)).collect()}


def test_mixed_texts_have_the_taken_words(spark):
    made = [(i, f"  {prose(i, 30 + i)}", f"s{i % 2}", "x", 1, 2) for i in range(20)]
    docs = spark.createDataFrame(made, SCHEMA)
    taken, texts = {r.doc_id: r.taken for r in mix_sources(docs).collect()}, Counter()
    for row in mixed_documents(docs).collect():
        assert row.text.split() == made[row.doc_id][1].split()[:len(row.text.split())]
        texts[row.doc_id] += len(row.text.split())
    assert texts == {i: n for i, n in taken.items() if n}


def test_mix_takes_rows_without_an_id_and_repeated_rows(spark):
    made = [(None if i % 3 == 0 else i // 2, prose(i, 30 + i), f"s{i % 2}") for i in range(24)]
    made += [made[0], made[1], made[1]]
    docs = spark.createDataFrame(made, "doc_id long, text string, source string")
    want, got = Counter(), Counter()
    for row in mix_sources(docs).collect():
        want[row.source, row.doc_id] += row.taken
    for row in mixed_documents(docs).collect():
        got[row.source, row.doc_id] += len(WORD.findall(row.text))
    assert got == +want and got["s0", None] > 0
    packed = pack_documents(mixed_documents(docs), vocabulary())
    assert packed.filter("doc_id is null").count() > 0


@pytest.mark.parametrize("bits", [64, 3])
def test_exact_copies_match_plain_grouping(docs, rows, bits):
    groups = {}
    for doc_id, text, *_ in rows:
        groups.setdefault(re.sub("[\x20\x09-\x0D]+", " ", text or ""), []).append(doc_id)
    want = []
    for text, ids in groups.items():
        keep = min((i for i in ids if i is not None), default=None)
        # Of rows that repeat the doc_id that stays, one is kept.
        first = ids.index(keep)
        want += [(i, keep, len(ids), k == first, hashlib.sha256(text.encode()).hexdigest()) for k, i in enumerate(ids)]
    got = [(r.doc_id, r.keep_id, r.group_size, r.kept, r.text_sha256) for r in exact_copies(docs, bits).collect()]
    assert Counter(got) == Counter(want)


def test_text_put_before_another_leaves_its_chunks(spark):
    """Made-up texts in three scripts, one of them and one in Latin letters without any spaces."""
    r = random.Random(6)
    words = lambda letters, n: "".join("".join(r.choices(letters, k=r.randint(1, 9))) + " " for _ in range(n))
    han = "".join(map(chr, range(0x4E00, 0x4F00)))
    texts = [words("abcdefghijklmnoprstuvwy", 20_000), words("абвгдежзиклмнопрстуя", 8_000), "".join(r.choices(han, k=40_000)), "".join(r.choices("abcdefgh0123456789", k=200_000)),
                 "".join(r.choices("\U0001F600\U0001F601\U0001F602 éàüöß", k=40_000))]
    put = "Some words of another kind, é, put before it. " * 5
    docs = spark.createDataFrame([(i, p + t) for i, t in enumerate(texts) for p in ("", put)], "doc_id long, text string")
    chunks = {}
    for row in with_chunks(docs).collect():
        assert "".join(row._chunks) == row._text
        chunks.setdefault(row.doc_id, []).append(Counter(row._chunks))
    for i, (one, other) in chunks.items():
        assert sum((one & other).values()) >= 0.9 * max(one.total(), other.total()), i
        assert one.total() > 20


def test_near_copies_match_all_pairs(docs, rows):
    def shingles(text):
        words = WORD.findall(re.sub("[A-Z]", lambda c: c[0].lower(), text or ""))
        return {tuple(words[i:i + 5]) for i in range(len(words) - 4)} or ({tuple(words)} if words else set())

    known = {r[0]: shingles(r[1]) for r in rows if r[0] is not None}
    component = {i: i for i in known}
    for _ in known:
        for a, x in known.items():
            for b, y in known.items():
                if x and y and 100 * len(x & y) >= 80 * len(x | y):
                    component[a] = component[b] = min(component[a], component[b])
    got = Counter((r.doc_id, r.n_shingles, r.component_id, r.kept) for r in near_copies(docs).collect() if r.doc_id is not None)
    want = Counter((i, len(s), component[i], component[i] == i) for i, s in known.items())
    # The row that repeats a doc_id is a copy of the first one.
    again = rows[25][0]
    want[again, len(known[again]), component[again], False] += 1
    assert got == want


@pytest.mark.parametrize("drop", [drop_exact_copies, drop_near_copies])
def test_one_row_of_each_text_stays(spark, drop):
    """Rows ingested twice, a doc_id that two texts share, and copies without a doc_id."""
    a, b, c, d = (prose(i, 80) for i in range(50, 54))
    made = [(1, a), (1, a), (1, a), (2, b), (3, b), (3, c), (None, a), (None, d), (None, d)]
    kept = drop(spark.createDataFrame(made, "doc_id long, text string").repartition(3)).collect()
    assert Counter((r.doc_id, r.text) for r in kept) == Counter([(1, a), (2, b), (3, c), (None, d)])


def test_near_copies_of_a_large_group_with_bridges(spark):
    """Each text differs from the next in one word more, so only neighbours are alike, and all are one group."""
    words = prose(5, 400).split()
    made = []
    for i in range(60):
        words[(7 * i) % len(words)] = f"new{i}"
        made.append((i, " ".join(words), "s", None, None, None))
    got = near_copies(spark.createDataFrame(made, SCHEMA)).collect()
    assert {r.component_id for r in got} == {0}


def test_encoder_and_merge_counter_match_the_library(spark, docs, rows):
    library = Tokenizer.from_file(vocabulary())
    r = random.Random(3)
    texts = ["".join(r.choice([chr(r.randrange(1, 0x3000)), chr(r.randrange(1, 128)), " .,'ś\n", "<|endoftext|>"]) for _ in range(50)) for _ in range(500)]
    want = [e.ids for e in library.encode_batch(texts, add_special_tokens=False)]
    ids, counts = TextEncoder(vocabulary(), capacity=2000).encode(pa.array(texts))
    assert [x.tolist() for x in np.split(ids, np.cumsum(counts)[:-1])] == want
    made = spark.createDataFrame([(i, t, None, None, None, None) for i, t in enumerate(texts)] + rows[:12], SCHEMA)
    expected = [*map(len, want), *(len(library.encode(t[1] or "", add_special_tokens=False).ids) for t in rows[:12])]
    assert sorted(x.n_tokens for x in count_tokens(made, vocabulary()).collect()) == sorted(expected)


def test_merge_counter_matches_the_library_for_every_character():
    library, counter = Tokenizer.from_file(vocabulary()), MergeCounter(vocabulary())
    texts = [f"a{chr(c)}B" for c in range(0x30000) if not 0xD800 <= c < 0xE000]
    want = [len(e.ids) for e in library.encode_batch_fast(texts, add_special_tokens=False)]
    assert [chr(ord(t[1])) for t, n, m in zip(texts, want, map(counter.count, texts)) if n != m] == []


def test_pair_grammar_round_trip():
    r = np.random.default_rng(1)
    for ids in (np.repeat([5], 999), r.integers(0, 4, 5000), r.integers(0, 40_000, 50), np.array([1])):
        ends = np.unique([*r.integers(1, len(ids) + 1, 5), len(ids)])
        rules, lengths, symbols, stops = compress(ids, ends, 50_000)
        assert (expand(symbols, 50_000, rules, lengths) == ids).all()
        for a, b, x, y in zip([0, *ends], ends, [0, *stops], stops):
            assert (expand(symbols[x:y], 50_000, rules, lengths) == ids[a:b]).all()


def ids_of(rows):
    library = Tokenizer.from_file(vocabulary())
    return [(r[0], [*library.encode(r[1] or "", add_special_tokens=False).ids, 1]) for r in rows]


def crc(ids):
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def test_token_files_read_back(spark, docs, rows, scratch):
    location = os.path.join(scratch, "files")
    write_token_files(docs, location, vocabulary(), shard_bytes=5000)
    got = sorted((r.start, r.doc_id, r.n_tokens, r.ids_crc32) for r in read_token_files(spark, location).collect())
    assert [r[1] for r in got] == sorted((r[0] for r in rows), key=lambda i: -1 if i is None else i)
    assert [r[0] for r in got] == [sum(x[2] for x in got[:k]) for k in range(len(got))]
    assert sorted((len(x), crc(x)) for _, x in ids_of(rows)) == sorted((r[2], r[3]) for r in got)


def test_packing_is_gapless_and_complete(docs, rows):
    got = sorted(pack_documents(docs, vocabulary(), limit=512).collect(), key=lambda r: (r.sequence_id, r.offset))
    ends = {}
    for r in got:
        assert r.offset == ends.get(r.sequence_id, 0)
        ends[r.sequence_id] = r.offset + r.length
    assert max(ends.values()) <= 512
    want = [(i, k // 512, k, len(x[k:k + 512]), crc(x[k:k + 512])) for i, x in ids_of(rows) for k in range(0, len(x), 512)]
    order = lambda x: tuple(-1 if v is None else v for v in x)
    assert sorted(((r.doc_id, r.piece, r.start, r.length, r.ids_crc32) for r in got), key=order) == sorted(want, key=order)


def test_packed_ids_decode_to_the_texts(spark):
    made = [(i, prose(i, 40 + 9 * i).lower()) for i in range(70, 90)] + [(90, None)]
    packed = pack_documents(spark.createDataFrame(made, "doc_id long, text string").repartition(3), vocabulary(), limit=300, with_ids=True).collect()
    sequences, whole = {}, {}
    for r in sorted(packed, key=lambda r: (r.sequence_id, r.offset)):
        assert len(r.ids) == r.length and crc(r.ids) == r.ids_crc32
        sequences.setdefault(r.sequence_id, []).extend(r.ids)
        assert len(sequences[r.sequence_id]) == r.offset + r.length <= 300
    for r in sorted(packed, key=lambda r: (r.doc_id, r.piece)):
        whole.setdefault(r.doc_id, []).extend(r.ids)
    library = Tokenizer.from_file(vocabulary())
    said = lambda ids: "".join(library.id_to_token(i) for i in ids[:-1])
    assert {i: said(ids) for i, ids in whole.items()} == {i: "".join(library.encode(t or "", add_special_tokens=False).tokens) for i, t in made}


def test_ids_of_pieces_take_two_bytes_each_and_come_back_whole(spark):
    ids = [0, 1, 40_000, 65_535, 65_536, 3_000_000]
    signed = lambda x: x - 65_536 * (x > 32_767)
    halves = spark.createDataFrame([([signed(x) for x in ids[:4]], None), ([signed(x & 65_535) for x in ids], [x >> 16 for x in ids])],
                                   "low array<smallint>, high array<smallint>")
    assert [r.ids for r in halves.select(whole_ids().alias("ids")).collect()] == [ids[:4], ids]
    pieces = document_pieces(spark.createDataFrame([(1, "two words")], "doc_id long, text string"), vocabulary(), with_ids=True)
    assert dict(pieces.dtypes)["low"] == "array<smallint>" and pieces.first().high is None


def test_encoder_keeps_the_pieces_in_use_when_its_store_is_full():
    encoder = TextEncoder(vocabulary(), capacity=6)
    first = encoder.encode(pa.array(["often rare often seldom"]))[0].tolist()
    learned = []
    encoder._learn = lambda pieces, learn=encoder._learn: (learned.extend(pieces), learn(pieces))
    again = encoder.encode(pa.array(["often other words come rare"]))[0].tolist()
    assert sorted(learned) == ["come", "other", "words"] and again[:1] == first[:1]


def test_packing_plan_needs_few_sequences():
    r = random.Random(4)
    for _ in range(60):
        limit = r.choice([10, 50, 400])
        counts = Counter(r.randint(1, limit) for _ in range(r.choice([1, 5, 300])))
        fill, placed = Counter(), Counter()
        for length, first, last, copies, sequence, offset in packing_plan(counts, limit):
            assert first == placed[length]
            placed[length] = last
            for k in range((last - first) // copies):
                assert fill[sequence + k] == offset
                fill[sequence + k] += copies * length
        assert placed == counts and max(fill.values()) <= limit
        # Best-fit decreasing needs at most 11/9 of the least number and one more.
        assert len(fill) <= 11 / 9 * max(-(-sum(k * n for k, n in counts.items()) // limit), sum(n for k, n in counts.items() if 2 * k > limit)) + 1


def test_empty_tables(spark, empty, scratch):
    write_token_files(empty, os.path.join(scratch, "none"), vocabulary())
    results = [line_verdicts(empty), apply_line_rules(empty), mix_sources(empty), mixed_documents(empty), exact_copies(empty), near_copies(empty),
               count_tokens(empty, vocabulary()), pack_documents(empty, vocabulary()), read_token_files(spark, os.path.join(scratch, "none"))]
    assert [r.count() for r in results] == [0] * len(results)


def test_stages_keep_all_columns(docs):
    for stage in (apply_line_rules, drop_exact_copies, drop_near_copies, mixed_documents):
        assert stage(docs).columns == docs.columns and stage(docs).count() > 0
