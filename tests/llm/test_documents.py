"""Operators on documents, on small rows built here and against plain versions of the same rule."""

from __future__ import annotations

import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F
from eventlake.llm import credentials, decontaminate, fingerprints, personal, pieces, quality, simhash, token_counts
from eventlake.llm.tagger import Tagger

SCHEMA = "doc_id long, text string, component string, code long"  # with names that operators use themselves
WORDS = "river stone field light water house small green about under never other".split()


def made_up_text(seed: int, n: int = 60) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + str(rng.randrange(50)) for _ in range(n))


@pytest.fixture(scope="module")
def odd(spark):
    """Null and empty texts, repeated rows, a null id, odd characters and a long word."""
    texts = [None, "", " ", "a  b ", "é▁x 漢字\n\nꙮ", "x" * 20_000, made_up_text(1), made_up_text(1)]
    rows = [(i, t, "c", 1) for i, t in enumerate(texts)] + [(6, made_up_text(1), "c", 1), (None, "no id", None, None)]
    return spark.createDataFrame(rows, SCHEMA)


def test_token_counts_equal_the_tokenizer(odd):
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=token_counts.default_model_path())
    want = sorted(len(model.encode(r["text"] or "")) for r in odd.collect())
    assert sorted(r["n_tokens"] for r in token_counts.count_tokens(odd).collect()) == want


def test_pieces_follow_the_best_path_and_decode():
    scored = {"▁": (0, -3.0), "a": (1, -2.0), "b": (2, -2.0), "ab": (3, -2.5), "▁a": (4, -2.5), "bb": (5, -9.0)}
    model = pieces.PieceModel.build(scored, list(range(6, 262)), 262)
    encoder = pieces.TextEncoder(model)
    (ids,) = encoder(np.array(["ab bé"], dtype=object))
    assert ids.tolist() == [4, 2, 0, 2, 6 + 0xC3, 6 + 0xA9]
    assert model.decode(ids) == "ab bé"


def test_stored_pieces_decode_to_their_texts(odd):
    model = pieces.PieceModel.load(token_counts.default_model_path())
    encoded = pieces.encode_documents(odd)
    decoded = encoded.select(pieces.decode_pieces(F.col("piece_ids"), encoded, model).alias("text"))
    want = sorted((r["text"] or "").replace("▁", " ") for r in odd.collect())
    assert sorted(r["text"] for r in decoded.collect()) == want
    assert encoded.where("n_pieces = size(piece_ids)").count() == odd.count()


def test_simhash_groups_equal_brute_force(spark):
    texts = [made_up_text(i % 40) + (" extra" if i % 3 else "") for i in range(120)] + [None, "", "one two"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    codes = [simhash.shingle_fingerprint(t or "") for t in texts]
    group = list(range(len(codes)))
    for _ in codes:
        group = [min(group[j] for j, b in enumerate(codes) if (a ^ b).bit_count() <= 4) for a in codes]
    got = {r["doc_id"]: (r["fingerprint"], r["component_id"]) for r in simhash.near_duplicates(docs).collect()}
    assert got == {i: (f"{c:016x}", g) for i, (c, g) in enumerate(zip(codes, group))}


@pytest.mark.parametrize("agreeing", [1, 2, 3])
def test_cells_of_any_width_find_all_links(spark, monkeypatch, agreeing):
    rng = random.Random(agreeing)
    codes = [0, (1 << 64) - 1]
    for _ in range(60):
        codes.append(rng.getrandbits(64))
        for _ in range(4):  # up to four bits from the last one, or five and apart from it
            codes.append(codes[-1] ^ sum(1 << b for b in rng.sample(range(64), rng.randrange(1, 6))))
    codes = sorted({c - (1 << 64) if c >> 63 else c for c in codes})
    near = [[j for j, b in enumerate(codes) if ((a ^ b) & ((1 << 64) - 1)).bit_count() <= 4] for a in codes]
    group = list(range(len(codes)))
    for _ in codes:
        group = [min(group[j] for j in others) for others in near]
    monkeypatch.setattr(simhash, "CHUNK", 16)
    monkeypatch.setattr(simhash, "blocks_per_cell", lambda n, bits: agreeing)
    found = simhash.fingerprint_components(spark.createDataFrame([(c,) for c in codes], "code long"))
    assert {r.code: r.component for r in found.collect()} == {c: codes[g] for c, g in zip(codes, group)}


def test_cells_get_wider_keys_as_fingerprints_grow():
    assert [simhash.blocks_per_cell(n, 4) for n in (0, 10**7, 10**8, 10**9, 10**11)] == [1, 1, 2, 2, 3]


def test_gray_index_finds_all_pairs():
    rng = np.random.default_rng(0)
    codes = np.unique(rng.integers(0, 1 << 12, 600).astype(np.uint64))
    codes = codes[np.argsort(simhash.gray_rank(codes))]
    query, other = simhash.GrayIndex(codes).within(codes, 2)
    near = np.bitwise_count(codes[:, None] ^ codes[None]) <= 2
    assert set(zip(query.tolist(), other.tolist())) == set(zip(*(x.tolist() for x in np.nonzero(near))))


def test_fingerprints_tell_how_much_changed(spark):
    a = "\n".join(made_up_text(i, 8) for i in range(40))
    b = "\n".join(made_up_text(i, 8) for i in range(20, 60))
    rows = [(1, a, a), (2, a, b), (3, a, made_up_text(99, 400)), (4, None, ""), (5, "", "x y")]
    out = fingerprints.fingerprint_versions(spark.createDataFrame(rows, "doc_id long, a string, b string"), "a", {"b": "b"})
    near = {r["doc_id"]: r["near_b"] for r in out.collect()}
    assert near[1] == near[4] == 1 and near[5] == 0
    assert 0.4 < near[2] < 0.6 and near[3] < 0.1


def word_edits(a: list[str], b: list[str]) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_leaks_are_found_with_other_values(spark):
    # A made-up benchmark question, and the same question asked with other values.
    question = "On monday our friend Alice buys 12 apples and then gives 5 km of ribbon to Alice again before the shop closes at 12 today"
    again = question.replace("Alice", "Robert").replace("12", "31").replace(" 5 km", " 8 miles")
    mixed = again.replace("Robert again", "Maria again")
    rows = [(1, f"Before. {question}"), (2, f"some words then {again} and more"), (3, mixed), (4, made_up_text(3)), (5, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    asked = spark.createDataFrame([(7, question), (8, "too short"), (9, None)], "item_id long, text string")
    assert {(r["doc_id"], r["item_id"]) for r in decontaminate.find_leaks(docs, asked).collect()} == {(1, 7), (2, 7)}
    assert decontaminate.drop_leaks(docs, asked).count() == 3


def test_templates_keep_one_word_for_each_word_of_the_text(spark):
    text = " Then\tAnn  paid\n$5.20, or 3km;  Bob's 7 °C\r\n and 12 kmh, Eve-Lyn #n %. "
    words = decontaminate.in_both_cases(spark.createDataFrame([(1, text)], "item_id long, text string"), "item_id")
    columns = decontaminate.plain_words(words["text"]).alias("plain"), decontaminate.template_words(words["text"]).alias("template")
    written, lowered = words.orderBy("lowered").select(*columns).collect()
    assert written.plain == text.split() and lowered.plain == text.lower().split()
    assert written.template == "then #p paid #n or #n#u #p #n #u and #n kmh #p #n #u".split()
    assert lowered.template == "then ann paid #n or #n#u bobs #n °c and #n kmh evelyn #n #u".split()


def test_leaks_are_found_in_capitals(spark):
    # A made-up question with commas, after which a word in capitals looks like a name.
    question = "if a boat, a raft, a barge and 3 km of rope, all wet, cross the river, which one, if any, will sink first"
    docs = spark.createDataFrame([(1, f"Before. {question.upper()}"), (2, made_up_text(3))], "doc_id long, text string")
    asked = spark.createDataFrame([(7, question)], "item_id long, text string")
    assert [(r["doc_id"], r["item_id"]) for r in decontaminate.find_leaks(docs, asked).collect()] == [(1, 7)]


def test_leaks_are_found_without_an_id(spark):
    question = made_up_text(8, 30)
    rows = [(None, f"Before. {question}"), (None, made_up_text(3)), (1, made_up_text(4))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    asked = spark.createDataFrame([(7, question)], "item_id long, text string")
    assert [(r["doc_id"], r["item_id"]) for r in decontaminate.find_leaks(docs, asked).collect()] == [(None, 7)]
    assert {r["text"] for r in decontaminate.drop_leaks(docs, asked).collect()} == {rows[1][1], rows[2][1]}


def test_credentials_link_their_parts():
    # Invented credentials; none of them is real.
    secret = "q8ZtR3vLw0PxY7kNs2BdF5hJ"
    assert credentials.scan(f"see {secret} here")[-1] == ""
    both = f"client_id: app-7731 then {secret} at https://api.example.com"
    assert [s.split(":")[0] for s in credentials.scan(both)[-1].split(",")] == ["identifier", "secret", "endpoint"]
    long = f"client_id: app-7731 then {secret * 9}"  # as long as a session token
    assert [s.split(":")[0] for s in credentials.scan(long)[-1].split(",")] == ["identifier", "secret"]
    assert credentials.scan("token = 'abcdefgh' password: short")[:3] == (1, 0, 0)


def test_personal_data_patterns_and_tagger():
    # Invented contact data.
    text = "write to a.b@mail.example.com or +1 (068) 555-2748, 10.0.0.256 10.0.0.25; 4111 1111 1111 1111"
    assert [personal.KINDS[k] for k, _, _ in personal.pattern_spans(text)] == ["email", "ip", "card", "phone"]
    plain = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
    rng = random.Random(5)
    for _ in range(500):
        t = "".join(rng.choice("ab1.@@- _") for _ in range(30))
        assert [(a, b) for k, a, b in personal.pattern_spans(t) if k == 0] == [m.span() for m in plain.finditer(t)]
    tagger = Tagger(5, 3, 4)
    x, y = np.array([[0, 1, 2, 3], [4, 3, 2, 1]]), np.array([[0, 1, 1, 2], [2, 0, 0, 1]])
    _, grads = tagger.loss(x, y)
    for name, w in tagger.weights.items():
        at = tuple(0 for _ in w.shape)
        w[at] += 1e-5
        up = tagger.loss(x, y)[0]
        w[at] -= 2e-5
        assert abs((up - tagger.loss(x, y)[0]) / 2e-5 - grads[name][at]) < 1e-5
        w[at] += 1e-5


def test_quality_on_held_out_labels(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    scored = quality.run_score_documents(spark, folder).where("held_out")
    rows = scored.join(spark.read.parquet(os.path.join(folder, "labels.parquet")), "doc_id").collect()
    assert sum(r["predicted"] == r["quality"] for r in rows) >= 0.95 * len(rows)
    docs = spark.createDataFrame([(1, None), (2, "")], "doc_id long, text string")
    none = spark.createDataFrame([], "doc_id long, quality int")
    assert [r["score"] for r in quality.score_documents(docs, none).collect()] == [1.0, 1.0]
