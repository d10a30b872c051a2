"""Operators over documents, held against plain Python on small rows. All texts are made up for the tests."""

import random
import re
import zlib
from itertools import combinations

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from gridflex.llm import line_dedup, mixing, near_dedup, packing, personal_data, quality_model, quality_rules, secret_scan
from gridflex.llm.signals import describe
from gridflex.llm.spans import written

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def labels(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, quality int, toxic int")


def prose(seed, n):
    r = random.Random(seed)
    return " ".join(r.choice(["river", "stone", "walks", "under", "the", "of", "green", "light"]) + r.choice("abcdefg") for _ in range(n))


OPERATORS = {
    "lines": lambda d, l: line_dedup.without_repeated_lines(d),
    "secrets": lambda d, l: secret_scan.scan(d)[0],
    "personal": lambda d, l: personal_data.find(d),
    "near": lambda d, l: near_dedup.near_duplicates(d),
    "mix": lambda d, l: mixing.mix(d),
    "rules": lambda d, l: quality_rules.judge(d, quality_rules.fit(d, l)),
    "quality": lambda d, l: quality_model.score(d, quality_model.fit(d, l)),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_odd_rows_get_a_row_each_and_empty_tables_none(spark, documents, odd_rows, name):
    known = labels(spark, [(4, 1, 0), (6, 1, None), (7, 0, 0), (None, 1, 1), (99, None, 0)])
    got = OPERATORS[name](documents(odd_rows), known).collect()
    assert sorted(str(x.doc_id) for x in got) == sorted(str(x[0]) for x in odd_rows)
    assert OPERATORS[name](documents([]), labels(spark, [])).count() == 0


def test_lines_one_word_off_an_earlier_line_go(documents):
    base = "the quick brown fox jumps over the lazy dog near the old mill"
    changed, longer = base.replace("brown", "red"), base + " today"
    two_off = changed.replace("lazy", "tired").replace("old", "new")
    rows = [
        (1, f"{base}\nok\nfirst short line"),
        (2, f"{changed}\nok\nfirst short line\nfirst short lines"),
        (3, f"{longer}\n{two_off}\n  {base} "),
    ]
    got = {x.doc_id: (x.text, x.n_lines, x.n_removed) for x in line_dedup.without_repeated_lines(documents(rows)).collect()}
    assert got == {1: (rows[0][1], 3, 0), 2: ("ok\nfirst short lines", 4, 2), 3: (two_off, 3, 2)}


def _one_word_off(a, b):
    """Whether one changed, missing or extra word makes two word lists equal."""
    a, b = sorted((a, b), key=len)
    cut = [b[:i] + b[i + 1 :] for i in range(len(b))]
    return any(x == a for x in cut) or len(a) == len(b) and any(x == a[:i] + a[i + 1 :] for i, x in enumerate(cut))


def test_lines_go_only_beside_an_earlier_line_that_stays(documents):
    """Lines change word by word, so that the last of a chain has little in common with the first."""
    r, lines = random.Random(11), []
    for family in range(4):
        words = [f"{family}w{i}" for i in range(14)]
        for _ in range(25):
            lines.append(list(words))
            words = list(r.choice(lines[-3:])) if r.random() < 0.3 else words
            place = r.randrange(len(words))
            words[place : place + r.randrange(2)] = [f"new{r.randrange(40)}"] if len(words) < 20 else []
    r.shuffle(lines)
    stay = []
    for line in lines:
        if line not in stay and not any(_one_word_off(line, x) for x in stay):
            stay.append(line)
    text = [" ".join(x) for x in lines]
    rows = [(i, "\n".join(text[i * 10 : i * 10 + 10])) for i in range(10)]
    got = sorted((x.doc_id, x.text) for x in line_dedup.without_repeated_lines(documents(rows)).collect())
    assert [x for _, left in got for x in left.split("\n") if x] == [" ".join(x) for x in stay]
    assert 10 < len(stay) < 90


def test_lines_without_spaces_and_short_lines_in_repeated_places_go(documents):
    unspaced, token = "春天的河水在绿色的石头下面流过", "x" * 30
    rows = [
        (1, f"Two words\n\nthe river walks under the stone\nThe end\n{unspaced}\n{token}"),
        (2, f"Two words\n\nthe river walks under the stone\nThe end\n{unspaced}\n{token}\nnew"),
        (3, f"The end\nanother line under the stone\nTwo words\n{unspaced}"),
        (4, "Two words"),
        (5, "Two words"),
    ]
    got = {x.doc_id: x.text for x in line_dedup.without_repeated_lines(documents(rows)).collect()}
    assert got == {1: rows[0][1], 2: "\nnew", 3: "The end\nanother line under the stone\nTwo words", 4: "Two words", 5: "Two words"}


def test_copies_leave_no_short_lines_behind(spark, documents):
    text = "Two words\n\nthe river walks under the green stone\nThe end"
    rows = [(1, text), (2, text), (3, "Other words\nthe river walks under the green stone\na line of its own"), (4, "Two words")]
    got = {x.doc_id: x.text for x in corpus_pipeline.new_lines(spark, documents(rows), "").collect()}
    assert got == {1: text, 3: "Other words\na line of its own", 4: "Two words"}


def _components(sets, threshold):
    root = {i: i for i in sets}
    for a, b in combinations(sorted(sets), 2):
        both = len(sets[a] & sets[b])
        if both and 100 * both >= threshold * len(sets[a] | sets[b]):
            x, y = root[a], root[b]
            root = {i: min(x, y) if r in (x, y) else r for i, r in root.items()}
    return root


def test_near_duplicates_match_all_pairs(documents):
    r, rows = random.Random(3), []
    for family in range(6):
        words = prose(family, 120).split()
        for _ in range(60 if family == 0 else 8):
            copy = list(words)
            for _ in range(r.randrange(9)):
                copy[r.randrange(len(copy))] = f"new{r.random()}"
            rows.append((len(rows), " ".join(copy)))
    rows += [(900, "Two words"), (901, "two WORDS"), (902, None)]
    sets = {}
    for i, text in rows:
        w = WORD.findall((text or "").lower())
        sets[i] = {tuple(w[j : j + 3]) for j in range(len(w) - 2)} if len(w) > 2 else {tuple(w)} - {()}
    want = {i: (len(sets[i]), c, i == c) for i, c in _components(sets, 85).items()}
    got = near_dedup.near_duplicates(documents(rows), words=3, threshold=85).collect()
    assert {x.doc_id: (x.n_shingles, x.component_id, x.kept) for x in got} == want


def test_large_families_are_compared_across_blocks(documents, monkeypatch):
    monkeypatch.setattr(near_dedup, "BLOCK", 4)
    words = prose(1, 200).split()
    rows = [(i, " ".join(words[:i] + [f"own{i}"] + words[i + 1 :])) for i in range(40)]
    assert {x.component_id for x in near_dedup.near_duplicates(documents(rows)).collect()} == {0}


def test_secrets_are_scanned_once_per_blob_and_rule(documents):
    key = "AKIA" + "Q7" * 9
    text = f'password = "hunter22" token=abc Secret:token=zzzzzz {key} {"0af" * 9} api-key=1 é API_KEY: k.e/y+='
    first, ledger = secret_scan.scan(documents([(1, text), (2, text), (3, "nothing")]))
    got = {x.doc_id: x.s for x in first.select("doc_id", written(F.col("spans"), secret_scan.KINDS).alias("s")).collect()}
    want = []
    for kind, pattern, least, group in (
        ("assign", r"(?i:password|passwd|secret|token|api_?key)[\"']? *[:=] *[\"']?([A-Za-z0-9+/_.=-]+)", 6, 1),
        ("access", "(AKIA[A-Z0-9]+)", 20, 1),
        ("hex", "([0-9a-f]+)", 24, 1),
    ):
        want += [(m.start(), f"{kind}:{m.start()}:{m.end()}") for m in re.finditer(pattern, text) if len(m[group]) >= least]
    assert got == {1: ",".join(x for _, x in sorted(want)), 2: got[1], 3: ""}
    assert ledger.count() == 2
    again, new = secret_scan.scan(documents([(5, text), (6, "another text")]), ledger)
    assert new.count() == 1 and {x.doc_id: len(x.spans) for x in again.collect()} == {5: len(want), 6: 0}


def test_terms_that_reveal_a_person_are_removed(documents):
    rows = [(i, f"note {prose(i, 3)} Zorblax wrote ann@mail.example on day {prose(i + 50, 3)}") for i in range(8)]
    rows += [(100 + i, f"people wrote on that day, note {i}") for i in range(30)]
    docs = documents(rows)
    found = personal_data.find(docs)
    clean = {x.doc_id: x.text for x in personal_data.sanitised(docs, found).collect()}
    assert all("Zorblax" not in clean[i] and "[EMAIL]" in clean[i] and "wrote" in clean[i] for i in range(8))
    assert all(clean[i] == text for i, text in rows[8:])


def test_a_name_beside_a_rare_address_is_removed(documents):
    rows = [
        (1, "Please ask Zorblax at zorblax@mail.example for the key"),
        (2, "The garden belongs to Zorblax (zorblax@mail.example), who wrote the key"),
        (3, "Call Quennit, +45 12 34 56 78, for the key"),
        (6, "All mail goes to zorblax@mail.example"),
    ]
    # Copies add nothing to what is known of a term, and ordinary words stay.
    rows += [(4, rows[2][1]), (5, rows[2][1])] + [(10 + i, f"Please ask who wrote for the key, call {i}") for i in range(9)]
    docs = documents(rows)
    clean = {x.doc_id: x.text for x in personal_data.sanitised(docs, personal_data.find(docs)).collect()}
    assert clean[1] == "Please ask  at [EMAIL] for the key"
    assert "Zorblax" not in clean[2] and "who wrote the key" in clean[2]
    assert clean[3] == clean[4] == clean[5] == "Call [NAME], [PHONE], for the key"


def test_revealing_terms_are_marked_in_all_texts(documents):
    far = "the river walks under the green stone " * 4
    rows = [(i, f"{'ab'[i % 2]} day {i}: Zorblax, zorblax@mail.example {far}and ZORBLAX again") for i in range(6)]
    rows += [(10, f"{far}zorblax was here"), (11, f"{far}Zorblaxes were here")]
    rows += [(20 + i, f"{far}and again a day {i} was here, were here") for i in range(9)]
    found = personal_data.find(documents(rows))
    places = {x.doc_id: sorted((y.start, y.end) for y in x.added) for x in found.collect()}
    names = {i: [m.span() for m in re.finditer(r"(?i)\bzorblax\b(?!@)", text)] for i, text in rows}
    assert all(set(names[i]) <= set(places[i]) for i in names) and [len(names[i]) for i in (0, 10, 11)] == [2, 1, 0]
    assert places[10] == names[10] and places[11] == []


def test_personal_data_has_valid_numbers(documents):
    text = "a@b.c_d@e.f 1.2.3.4 1.2.3.400; 4111 1111 1111 1111, 4111111111111112 +45 (12) 34-56-78 +1 2 x"
    got = personal_data.find(documents([(1, text)])).first().base
    assert [(x.kind, x.value) for x in sorted(got)] == [
        (0, "a@b.c"), (0, "_d@e.f"), (1, "1.2.3.4"), (2, "4111 1111 1111 1111"), (3, "+45 (12) 34-56-78"),
    ]


def test_sources_come_near_their_targets(documents):
    r = random.Random(1)
    rows = [(i, "w " * r.randrange(1, 60), "abcd"[i % 4] if i % 9 else None) for i in range(2_400)] + [(9999, "w " * 20, "tiny")]
    got = mixing.mix(documents(rows)).collect()
    assert sorted(got) == sorted(mixing.mix(documents(rows[::-1]).repartition(5)).collect())
    assert all(x.taken == x.copies * x["size"] and 0 <= x.copies <= 2 for x in got)
    totals = {}
    for x in got:
        size, target, taken = totals.get((x.source_size, x.target), (0, 0, 0))
        totals[x.source_size, x.target] = (size + x["size"], x.target, taken + x.taken)
    assert all(k[0] == size and target <= 2 * size and abs(taken - target) < 60 for k, (size, target, taken) in totals.items())
    assert sum(x[1] for x in totals.values()) == pytest.approx(1.5 * sum(x[0] for x in totals.values()))


def test_pieces_put_every_token_in_full_sequences(documents, odd_rows):
    rows = odd_rows[:4] + [(10 + i, prose(i, 40 * i)) for i in range(40)]
    got = packing.pack(documents(rows).coalesce(1), capacity=512).collect()
    encode = packing.encoding(__import__("os").environ["TOKENIZER_DIR"]).encode
    ids = {i: [*encode(text or ""), packing.END] for i, text in rows}
    at = {}
    for x in sorted(got, key=lambda x: (str(x.doc_id), x.start)):
        part = ids[x.doc_id][x.start : x.start + x.length]
        assert x.start == at.get(x.doc_id, 0) and x.doc_tokens == len(ids[x.doc_id])
        assert x.ids_crc32 == zlib.crc32(b"".join(t.to_bytes(4, "little") for t in part))
        at[x.doc_id] = x.start + x.length
    assert at == {i: len(x) for i, x in ids.items()}
    filled = {}
    for x in sorted(got, key=lambda x: (x.sequence_id, x.offset)):
        assert x.offset == filled.get(x.sequence_id, 0)
        filled[x.sequence_id] = x.offset + x.length
    assert all(x & (x - 1) == 0 and x <= 512 for x in filled.values())


def test_fullest_matches_all_subsets():
    r = random.Random(2)
    for _ in range(50):
        lengths = [r.randrange(3, 40) for _ in range(8)]
        taken = packing.fullest({x: lengths.count(x) for x in lengths}, 60)
        sums = {sum(c) for n in range(9) for c in combinations(lengths, n)}
        assert sum(k * n for k, n in taken.items()) == max(x for x in sums if x <= 60)
        assert all(n <= lengths.count(k) for k, n in taken.items())


def test_counts_of_repeated_passages():
    passage = "one two three four five six seven eight nine"
    counts, _ = describe([f"{passage}\nx #\n{passage}\nx #\n\n", None, "é 😀"])
    assert counts.iloc[0][["n_words", "n_symbols", "n_dup_lines", "n_repeat_words"]].tolist() == [22, 2, 2, 22]
    assert counts["word_chars"].tolist()[1:] == [0, 2]


def junk(seed):
    return " ".join(f"{w}###" if seed % 2 else f"{w.upper()}!!" for w in prose(seed, 60).split())


def test_features_are_scaled_by_all_documents(spark, documents):
    rows = [(i, junk(i) if i % 3 else prose(i, 40)) for i in range(60)]
    model = quality_model.fit(documents(rows), labels(spark, [(i, int(i % 3 == 0), 0) for i in range(60)]))
    every = quality_model.features([text for _, text in rows]).astype(float)
    assert model.mean == pytest.approx(every.mean(axis=0)) and model.scale == pytest.approx(every.std(axis=0) + 0.01, abs=1e-6)


def test_share_of_good_text_is_estimated_without_bad_labels(spark, documents, monkeypatch):
    found, estimate = [], quality_model._prior
    monkeypatch.setattr(quality_model, "_prior", lambda *x: found.append(estimate(*x)) or found[0])
    rows = [(i, junk(i) if i % 10 < 3 else prose(i, 60)) for i in range(3000)]
    quality_model.fit(documents(rows), labels(spark, [(i, 1, 0) for i in range(3000) if i % 10 > 5]))
    assert found == [pytest.approx(0.7, abs=0.07)]


def test_held_out_junk_is_told_from_prose(spark, documents):
    rows = [(i, junk(i) if i % 5 == 0 else prose(i, 60 + i % 40) + ".") for i in range(900)]
    docs, known = documents(rows), labels(spark, [(i, int(i % 5 > 0), 0) for i in range(900)])
    scored = quality_model.score(docs, quality_model.fit(docs, known)).withColumn("test", quality_model.held_out(F.col("doc_id")))
    tested = [x for x in scored.collect() if x.test]
    assert len(tested) > 200 and sum(x.predicted == (x.doc_id % 5 > 0) for x in tested) > 0.97 * len(tested)
    judged = quality_rules.judge(docs, quality_rules.fit(docs, known)).collect()
    assert sum(x.kept == (x.doc_id % 5 > 0) for x in judged) > 0.95 * len(judged)


def test_quality_rules_learn_from_every_labelled_document(spark):
    words = F.array_join(F.transform(F.sequence(F.lit(1), F.lit(25)), lambda x: F.concat(F.lit("word"), x)), " ")
    docs = spark.range(20_100).select(F.col("id").alias("doc_id"), words.alias("text"))
    last = docs.orderBy(F.xxhash64("doc_id").desc()).first().doc_id
    labels = docs.select("doc_id", (F.col("doc_id") == last).cast("int").alias("quality"))
    assert quality_rules.fit(docs, labels) is not None
