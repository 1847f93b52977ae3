"""Corpus operators against plain versions of the same rules, on small rows made up for the test."""

import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from aitlens.llm import (bpe, fingerprints, host_rules, language_id, mixing, ngram_join, personal_data, repeats,
                         sharding, toxicity)
from aitlens.llm.textbytes import RangeHash, word_shingles

WORDS = {"en": "the and of that with from this have were which".split(),
         "de": "der und die nicht mit auch eine werden über für".split()}


def prose(seed, language="en", words=80):
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS[language]) + rng.choice(["", "", "e", "s", "er", "ung"[:2]]) for _ in range(words))


@pytest.fixture(scope="module")
def docs(spark):
    """Ordinary texts, copies, an edited copy, odd and empty rows, repeated rows and a column named like a result."""
    long = prose(99, words=400)
    texts = [prose(k, "de" if k % 3 == 0 else "en") for k in range(40)]
    texts += [long, long, long.replace("the", "teh", 1), "x " * 300, "", None, " \n\t ", "12 + 12", "A b", "a B", "é" * 5000]
    rows = [(k, t, "de" if k % 3 == 0 else "en", None if k % 7 == 0 else f"src{k % 3}", 0.5) for k, t in enumerate(texts)]
    rows += [rows[3], (None, "a row without a key", None, None, None)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, score double").repartition(3).cache()


@pytest.fixture(scope="module")
def empty(docs):
    return docs.limit(0)


def test_language_id(docs, empty):
    trees = language_id.train(docs.where("doc_id < 40"))
    found = {r.doc_id: r for r in language_id.identify(docs, trees).collect()}
    assert all(found[k].lang_pred == ("de" if k % 3 == 0 else "en") for k in range(40))
    assert all(found[k].lang_pred == "und" and found[k].score == 0 for k in (44, 45, 46, 47))
    assert language_id.recognised(docs, trees).columns == docs.columns
    assert {r.lang_pred for r in language_id.identify(docs, language_id.train(empty)).collect()} == {"und"}


def test_code_lengths_follow_the_counts():
    counts = {"x": language_id._gram_counts(np.frombuffer(b"abab", np.uint8), np.array([0, 4]))}
    bits = language_id.ContextTrees.fit(counts).code_lengths(np.frombuffer(b"ab", np.uint8), np.array([0, 2]))
    assert bits[0, 0] == pytest.approx(2.0)  # each byte: seen once in its context, against one escape


def test_long_texts_are_priced_in_stretches(docs):
    trees = language_id.train(docs.where("doc_id < 40"))
    texts = [prose(1), "", "é", prose(2, "de", 300)]
    data = np.frombuffer("".join(texts).encode(), np.uint8)
    offsets = np.cumsum([0, *[len(x.encode()) for x in texts]])
    whole = trees.code_lengths(data, offsets)
    for most in (1, 5, 64):
        assert trees.code_lengths(data, offsets, most) == pytest.approx(whole, rel=1e-5)


def test_toxicity(spark):
    rows = [(k, prose(k) + (" scoundrel" if k % 5 == 0 else ""), int(k % 5 == 0) if k % 2 else None) for k in range(400)]
    docs = spark.createDataFrame([*rows, (400, None, None), (401, "", 0)], "doc_id long, text string, toxic int")
    scored = {r.doc_id: r for r in toxicity.score(docs, toxicity.train(docs, prior=0.2)).collect()}
    assert all(scored[k].predicted == int(k % 5 == 0) for k in range(400))
    assert scored[400].score == scored[401].score < 0.5
    by_key = toxicity.train(docs.drop("toxic"), docs.select("doc_id", "toxic"), prior=0.2)
    assert {r.doc_id for r in toxicity.score(docs, by_key).where("predicted = 1").collect()} == set(range(0, 400, 5))
    nothing = toxicity.train(docs.where("toxic = 0"))
    assert {r.score for r in toxicity.score(docs, nothing).collect()} == {0.0}


def test_mixing(docs, empty):
    weights = mixing.temperature_weights(np.array([800.0, 100, 100]), most_repeats=2)
    assert weights[1] / 100 == pytest.approx(2 * weights[0] / 800)
    flat = mixing.temperature_weights(np.array([800.0, 100, 100]), entropy=1.5)
    assert -(flat * np.log2(flat)).sum() == pytest.approx(1.5)
    mixed = mixing.mix(docs)
    assert mixed.select("doc_id").distinct().count() == docs.select("doc_id").distinct().count()
    assert mixed.groupBy("doc_id", "pass_no").count().where("count > 1 and doc_id <> 3").count() == 0
    assert mixing.mix(docs, budget=500).count() < docs.count()
    assert mixing.mix(empty).count() == 0


def test_shards_fit_their_limit(spark, docs, empty):
    copies = docs.unionByName(spark.range(500).select(
        F.lit(7).cast("long").alias("doc_id"), F.lit("y" * 100).alias("text"), F.lit("en").alias("lang"),
        F.lit("s").alias("source"), F.lit(0.5).alias("score")))
    rows = sharding.assign_shards(copies, 12_000).collect()
    assert len(rows) == copies.count()
    total = Counter()
    for r in rows:
        total[r.shard] += r.n_bytes
    assert len(total) > 5 and max(total.values()) <= 12_000 and all(total[r.shard] == r.shard_bytes for r in rows)
    assert not any(a != b and a.startswith(b) for a in total for b in total)
    assert sharding.assign_shards(empty, 100).count() == 0


def test_repeats(docs, empty):
    rows = [r.text or "" for r in docs.orderBy("doc_id", "text").collect()]
    data = [x.encode() for x in rows]
    seen = Counter(x[k:k + 200] for x in data for k in range(len(x) - 199))
    expected = Counter()
    for x in data:
        gone = np.zeros(len(x), bool)
        for k in range(len(x) - 199):
            if seen[x[k:k + 200]] > 1:
                gone[k:k + 200] = True
        expected[len(x), int(gone.sum()), bytes(np.frombuffer(x, np.uint8)[~gone])] += 1
    found = repeats.remove_repeats(docs).collect()
    assert Counter((r.n_bytes, r.n_removed, bytes(r.kept)) for r in found) == expected
    assert repeats.remove_repeats(empty).count() == 0


def test_runs_of_many_copies_are_listed_once(spark):
    def listed(copies):
        texts = spark.createDataFrame([(1, prose(1))] * copies, "row long, text string").repartition(3)
        runs = repeats._marked_runs(texts)
        windows = repeats._repeated_windows(texts.dropDuplicates(["row"]), runs)
        return repeats._covered(runs, windows).select(F.size("#runs")).first()[0]

    assert listed(60) == listed(2) > 0


def test_document_measures(docs):
    for r in host_rules.judge(docs.select("doc_id", "source", F.col("text"), F.col("text").alias("copy"))).collect():
        words = re.findall(r"[^\x20\x09-\x0D]+", r.copy or "")
        windows = list(zip(words, words[1:], words[2:]))
        often = Counter(windows)
        covered = {k + d for k, w in enumerate(windows) if often[w] > 1 for d in range(3)}
        assert (r.n_words, r.word_chars, r.n_repeat_words) == (len(words), sum(map(len, words)), len(covered))
        assert r.base_failed == (len(words) < 50 or 2 * len(covered) > len(words))


def test_a_bad_host_takes_its_documents_along(spark):
    rows = [(k, f"h{k % 10}", prose(k) if k % 10 or k == 0 else "short") for k in range(400)]
    judged = host_rules.judge(spark.createDataFrame(rows, "doc_id long, source string, text string")).collect()
    assert {r.doc_id for r in judged if r.kept} == {k for k in range(400) if k % 10}


def test_fingerprints_estimate_the_jaccard_similarity(spark):
    def shingles(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", text.lower())
        return {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))}

    method, errors = fingerprints.OnePermutationMinHash(), []
    for k in range(60):
        text = prose(k, words=300)
        other = text[:len(text) * k // 60] + prose(900 + k, words=300)[len(text) * k // 60:]
        own, changed = method.fingerprints(pa.array([text, other]))
        both = shingles(text) & shingles(other)
        errors.append(method.likeness(own, changed) - len(both) / len(shingles(text) | shingles(other)))
    assert abs(np.mean(errors)) < 0.02 and np.std(errors) < 0.05
    rows = spark.createDataFrame([("a b",), ("A  b",), ("",), (None,)], "text string")
    found = [r.fingerprint for r in fingerprints.fingerprint(rows).collect()]
    assert found[0] == found[1] != "" and found[2:] == ["", ""]


@pytest.mark.parametrize("words", range(6))
def test_a_block_with_few_words(words):
    """A block may hold any number of words, also fewer than a shingle has."""
    text = " ".join("see you soon my friend".split()[:words])
    data = np.frombuffer(text.encode(), np.uint8)
    for size in (4, 5):
        hashes, first = word_shingles(data, np.array([0, len(data)]), size)
        assert len(hashes) == first[-1] == (max(1, words - size + 1) if words else 0)


def test_strings_equal_modulo_powers_of_two_differ():
    """The Thue-Morse string and its complement collide in any hash that is a polynomial modulo 2**64."""
    one = bytes(97 + bin(k).count("1") % 2 for k in range(4096))
    other = one.translate(bytes.maketrans(b"ab", b"ba"))
    data = np.frombuffer(one + other, np.uint8)
    for size in (1024, 2048, 4096):
        first, second = RangeHash(data).ranges(np.array([0, 4096]), np.array([size, 4096 + size]))
        assert first != second
        assert RangeHash(data[4096:]).grams(size)[0] == second


def test_bpe_equals_the_library_and_streams():
    from tokenizers import Tokenizer
    path = os.environ["TOKENIZER_DIR"]
    library = Tokenizer.from_file(os.path.join(path, "word_bpe_49k.json"))
    vocabulary = bpe.Vocabulary(bpe.read_vocabulary(path))
    rng = random.Random(5)
    parts = ["a", "th", "in", "hello", "Σ", "É", "日本", "'s", "'LL", " ", "\n", "12", "!!", "<|endoftext|>", "é", "😀", "\x85"]
    texts = ["", *["".join(rng.choice(parts) for _ in range(rng.randrange(60))) for _ in range(300)], "hath" * 900]
    plain = bpe.Decoder(vocabulary, plain=True)
    ids, ends = bpe.Encoder(vocabulary, buffer=vocabulary.lookahead + 400).encode(texts)
    for k, text in enumerate(texts):
        wanted = library.encode(text, add_special_tokens=False).ids
        assert ids[ends[k]:ends[k + 1]].tolist() == wanted
        decoded = library.decode(wanted, skip_special_tokens=False)
        assert "".join([*[plain.feed([x]) for x in wanted], plain.finish()]) == decoded
        assert bpe.text_digest(plain, np.array(wanted), at_once=7) == hashlib.sha256(decoded.encode()).hexdigest()
    decoder = bpe.Decoder(vocabulary)
    own = bpe.Encoder(vocabulary).encode(["hello 日本 wörld"])[0]
    assert "".join([*[decoder.feed([x]) for x in own], decoder.finish()]) == "hello 日本 wörld "
    cut = own[:-1]  # whole characters come out as soon as their last byte is known, a broken one at the end
    assert "hello 日本 wörld ".startswith((decoder.feed(cut) + decoder.finish()).rstrip("\ufffd"))


def test_other_columns_survive_whatever_their_names(spark, tmp_path):
    """Input columns named like intermediate results come back unchanged."""
    names = ["row", "block", "prefix", "code", "cell", "terms", "text_id", "found", "tokens", "full", "left", "host_kept",
             "failure_rate", "order", "start", "Kept"]
    rows = [(k, f"src{k % 2}", prose(k), *[f"{x}{k}" for x in names]) for k in range(12)]
    docs = spark.createDataFrame(rows, ["doc_id", "source", "text", *names])
    results = {"mix": mixing.mix(docs), "shards": sharding.assign_shards(docs, 2000), "repeats": repeats.remove_repeats(docs),
               "personal": personal_data.find_personal_data(docs), "sanitise": personal_data.sanitise(docs), "judge": host_rules.judge(docs)}
    replaced = {"repeats": {"Kept"}, "personal": {"found"}, "judge": {"failure_rate", "Kept"}}
    for name, result in results.items():
        assert len({c.lower() for c in result.columns}) == len(result.columns), name
        own = [x for x in names if x not in replaced.get(name, ())]
        found = result.select("doc_id", *own).distinct().collect()
        assert sorted(map(tuple, found)) == [(k, *[f"{x}{k}" for x in own]) for k in range(12)], name
    keyed = docs.unionByName(docs.where("doc_id = 3").withColumn("doc_id", F.lit(None).cast("long")))
    sharding.write_shards(keyed, sharding.assign_shards(keyed, 2000), str(tmp_path / "shards"))
    assert spark.read.parquet(str(tmp_path / "shards")).count() == 13


def test_personal_data(spark):
    text = "mail jo.doe@mail.example.com or 10.0.0.255, 1.2.3.999; card 4111 1111 1111 1111, call +49 (30) 123-4567"
    assert [(personal_data.KINDS[k], text[a:b]) for k, a, b in personal_data.find_patterns(text)] == [
        ("email", "jo.doe@mail.example.com"), ("ip", "10.0.0.255"), ("card", "4111 1111 1111 1111"), ("phone", "+49 (30) 123-4567")]
    # A made-up owner who always stands beside the address, in ever new surroundings.
    rows = [(k, f"{prose(k, words=20)} w{k} Zaphodia x{k} z@b.example and {prose(k + 50, words=20)}") for k in range(12)]
    rows += [(20, "Zaphodia was here"), (21, None), (22, ""), *[(k, prose(k)) for k in range(30, 90)]]
    clean = {r.doc_id: r.text for r in personal_data.sanitise(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert clean[20] == "[term] was here" and "[email]" in clean[3] and "Zaphodia" not in clean[3]
    assert clean[21] is None and clean[22] == "" and clean[30] == prose(30)


def test_terms_in_fixed_phrases_and_among_copies(spark):
    # Made-up people and addresses.
    signed = [f"{prose(k, words=30)} contact Quillon Vexley at qv@x.example {prose(k + 50, words=30)}" for k in range(8)]
    copied = [f"{prose(k + 100, words=30)} w{k} Zaphodia x{k} z@b.example {prose(k + 150, words=30)}" for k in range(8)]
    # One text in many slightly different copies: its rare word proves nothing.
    words = f"{prose(200, words=40)} gloves from Brimtown order@c.example {prose(201, words=40)}".split()
    edited = [" ".join([*words[:k], f"edit{k}", *words[k + 1:]]) for k in [*range(35), *range(50, 80)]]
    texts = [*signed, *copied, *copied[:1] * 40, *edited, "Quillon Vexley, Zaphodia, Brimtown", *[prose(k) for k in range(300, 500)]]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    clean = {r.doc_id: r.text for r in personal_data.sanitise(docs).collect()}
    assert clean[texts.index("Quillon Vexley, Zaphodia, Brimtown")] == "[term] [term], [term], Brimtown"


def test_similar_documents(docs, empty):
    def shingles(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        return set(zip(*[words[k:] for k in range(4)])) or ({tuple(words)} if words else set())

    rows = [(r.doc_id, shingles(r.text)) for r in docs.where("doc_id is not null").collect()]
    name = {k: k for k, _ in rows}
    for _ in rows:
        for a, x in rows:
            for b, y in rows:
                if x and y and 100 * len(x & y) >= 85 * len(x | y):
                    name[a] = name[b] = min(name[a], name[b])
    found = ngram_join.similar_documents(docs, words=4, percent=85).where("doc_id is not null").collect()
    assert {r.doc_id: r.component_id for r in found} == name
    assert all(r.n_shingles == len(dict(rows)[r.doc_id]) for r in found)
    linked = lambda x: sum(bool(x and y) and 100 * len(x & y) >= 85 * len(x | y) for _, y in rows)
    assert all(r.n_links == max(0, linked(dict(rows)[r.doc_id]) - 1) for r in found)
    assert ngram_join.similar_documents(empty).count() == 0
    kept = ngram_join.without_near_copies(docs, words=4, percent=85)
    assert kept.columns == docs.columns and kept.count() == len(set(name.values())) + 1


def test_links_are_counted_once_across_blocks(spark, monkeypatch):
    base = prose(7, words=120).split()
    texts = [" ".join([*base[:3 * k], f"edit{k}", *base[3 * k + 1:100 + k % 20]]) for k in range(30)]
    texts += texts[:5]
    sets = [set(zip(*[x.split()[k:] for k in range(4)])) for x in texts]
    wanted = {k: sum(100 * len(x & y) >= 85 * len(x | y) for y in sets) - 1 for k, x in enumerate(sets)}
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for members in (1000, 6):
        monkeypatch.setattr(ngram_join, "MEMBERS", members)
        found = ngram_join.similar_documents(docs, words=4, percent=85).collect()
        assert {r.doc_id: r.n_links for r in found} == wanted and max(wanted.values()) > 5


def test_texts_that_share_phrases_by_chance_form_no_family(spark, monkeypatch):
    # So few counters tell rare shingles from common ones as badly as the usual number does in a very large corpus.
    monkeypatch.setattr(ngram_join, "CELLS", ngram_join.SLOTS)
    rng = random.Random(3)
    texts = [" ".join(f"see page p{rng.randrange(50)} of word{k}x{n}" for n in range(20)) for k in range(200)]
    texts.append(texts[7].replace("word7x3", "edited"))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    families = ngram_join._families(ngram_join._prefixes(docs, "text", 4, 85), 85)
    assert [r["count"] for r in families.groupBy("family").count().collect()] == [2]


@pytest.mark.parametrize("percent", [40, 60])
def test_similar_documents_at_other_thresholds(spark, percent):
    rng = random.Random(percent)
    texts = []
    for k in range(12):
        words = [f"w{k}x{n}" for n in range(rng.choice([1, 2, 5, 30]))]
        texts += [" ".join(words), *[" ".join(x for x in words if rng.random() > share) for share in (0.1, 0.3, 0.6)]]
    sets = [set(x.split()) for x in texts]
    wanted = [max(0, sum(bool(x) and 100 * len(x & y) >= percent * len(x | y) for y in sets) - 1) for x in sets]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = ngram_join.similar_documents(docs, words=1, percent=percent).collect()
    assert [r.n_links for r in sorted(found)] == wanted
