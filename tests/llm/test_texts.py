"""Token counts, encodings, languages, toxicity and the n-gram join on small
made-up texts, against the tokenizers library and brute force."""

import itertools
import os
import random
import time
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from pipewatch.llm import bpe, language, toxicity
from pipewatch.llm.ngram_join import band_shape, candidates, drop_near_copies, ngram_jaccard_join, signatures
from pipewatch.llm.token_counts import token_count

# Invented texts: odd white space, scripts, repeats, special tokens, long words.
ODD = [
    None, "", " ", "  a", "a  b \n c\t", "it's we'll 'S", "aaaaaaaaa" * 400, "<|endoftext|> x<|endoftext|>", "a\x1c b\x85 c\u2003d",
    "日本語 テスト", "123 4567,8.9e10", "🙂🙂 e\u0301", "qwertyuiop" * 300, "The cat sat. " * 2000, "The cat sat. ",
]


@pytest.fixture(scope="module")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def odd_texts(spark):
    return spark.createDataFrame([(i, t, "x") for i, t in enumerate(ODD)], "doc_id long, text string, token_ids string")


def test_tokens_equal_the_librarys(odd_texts, tokenizer_file):
    spark = odd_texts.sparkSession
    ids = odd_texts.select("doc_id", "text", bpe.encode(spark, "text", tokenizer_file).alias("ids"), token_count(spark, "text", tokenizer_file).alias("n"))
    rows = ids.withColumn("back", bpe.decode(spark, "ids", tokenizer_file)).orderBy("doc_id").collect()
    library = Tokenizer.from_file(tokenizer_file)
    for r in rows:
        expected = library.encode(r["text"] or "", add_special_tokens=False).ids
        assert r["ids"] == expected, r["text"]
        assert r["n"] == len(expected)
        assert r["back"] == (r["text"] or "")


def test_decode_of_broken_ids(spark, tokenizer_file):
    library = Tokenizer.from_file(tokenizer_file)
    half = library.encode("é", add_special_tokens=False).ids + library.encode("日", add_special_tokens=False).ids[:1]
    df = spark.createDataFrame([(half,), ([10**6, None, 64],), (None,), ([],)], "ids array<int>")
    got = [r[0] for r in df.select(bpe.decode(spark, "ids", tokenizer_file)).collect()]
    assert got == [library.decode(half, skip_special_tokens=False), library.decode([64]), "", ""]


def test_no_rows(spark, tokenizer_file):
    none = spark.createDataFrame([], "doc_id long, text string, lang string, toxic int")
    assert none.select(bpe.encode(spark, "text", tokenizer_file)).count() == 0
    assert ngram_jaccard_join(none).collect() == []
    model = language.train(none)
    assert model.predict(["abc", None])[0] == ["und", "und"]
    assert toxicity.train(none, none).score("hello there") < 0.5


def words_of(rng, syllables, n):
    return " ".join("".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(n))


def test_language_accuracy_on_held_out_texts(spark):
    rng = random.Random(1)
    kinds = {"aa": ["the", "ing", "er", "sh"], "bb": ["über", "sch", "ein", "ich"], "cc": ["ción", "os", "llo", "ña"]}
    rows = [(words_of(rng, syllables, 40), name) for name, syllables in kinds.items() for _ in range(60)]
    docs = spark.createDataFrame([*rows, (None, "aa"), ("text", None)], "text string, lang string")
    model = language.train(docs)
    fresh = [(words_of(rng, syllables, 12), name) for name, syllables in kinds.items() for _ in range(30)]
    df = spark.createDataFrame([*fresh, (None, "und"), ("", "und"), ("12 !?", "und")], "text string, lang string")
    assert df.where(language.identify(spark, "text", model)["lang"] != F.col("lang")).count() == 0


def test_code_lengths_are_those_of_the_context_tree():
    """A byte-by-byte reading of the tree gives the compiled lengths."""
    text = "banana bandana "
    data, _ = language.text_bytes([text])
    key, n = np.unique(language.windows(data), return_counts=True)
    model = language.LanguageModel(pd.DataFrame({"language": "x", "window": key, "n": n}))
    grams = [tuple(data[i - 3 : i + 1].tolist()) for i in range(3, len(data))]

    def probability(context, byte):
        seen = [g[-1] for g in grams if g[3 - len(context) : 3] == context]
        shorter = (lambda b: probability(context[1:], b)) if context else (lambda b: 1 / 256)
        if not seen:
            return shorter(byte)
        kinds = set(seen)
        escape = len(kinds) / (len(seen) + len(kinds))
        return seen.count(byte) / len(seen) * (1 - escape) if byte in kinds else escape * shorter(byte) / (1 - sum(map(shorter, kinds)))

    probe = "bananas é"
    codes = language.text_bytes([probe])[0].tolist()
    expected = -sum(np.log2(probability(tuple(codes[i - 3 : i]), codes[i])) for i in range(3, len(codes)))
    got = model.code_lengths(["", probe, ""])[:, 0]
    assert got == pytest.approx([0, expected, 0], rel=1e-9)
    assert sum(probability((97, 110), b) for b in range(256)) == pytest.approx(1)


def test_rare_scripts_keep_their_languages_apart(spark):
    """Two made-up Cyrillic languages with few texts among a large Latin one."""
    rng = random.Random(5)
    kinds = {"aa": (["the", "ing", "er", "sh"], 1500), "ru": (["про", "ст", "ый", "ого"], 20), "uk": (["при", "сь", "ій", "ого"], 20)}
    docs = spark.createDataFrame([(words_of(rng, s, 30), name) for name, (s, n) in kinds.items() for _ in range(n)], "text string, lang string")
    model = language.train(docs)
    fresh = [(words_of(rng, kinds[name][0], 8), name) for name in ("ru", "uk") for _ in range(100)]
    found, _ = model.predict([t for t, _ in fresh])
    assert sum(a == b for a, (_, b) in zip(found, fresh)) >= 190


@pytest.mark.parametrize("text", ["½", "5²", "Ⅷ", "12 !?", "_", "\u0301"])
def test_signs_that_are_no_letters(spark, text):
    docs = spark.createDataFrame([("some words", "aa"), ("других слов", "bb")], "text string, lang string")
    assert language.train(docs).predict([text, "x", "ªº"])[0][0] == "und"


def test_long_clauses_take_linear_time():
    """One made-up text of a million words without a full stop."""
    grammar = toxicity.Grammar({})
    start = time.process_time()
    assert grammar.score("word " * 1_000_000) == pytest.approx(grammar.score(""), abs=1e-9)
    assert time.process_time() - start < 20


def test_toxicity_learns_stems_and_weighs_clauses(spark):
    """The insults ("zork...") are made up for the test."""
    rng = random.Random(2)
    rows = []
    for i in range(400):
        words = words_of(rng, ["la", "mo", "ti", "ren"], 60).split()
        toxic = i % 4 == 0
        if toxic:
            for at in (5, 20, 40):
                words.insert(at, "zork" + rng.choice(["a", "en", "ish", ""]))
        rows.append((i, " ".join(words) + ".", int(toxic)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    grammar = toxicity.train(docs.drop("toxic").where("doc_id % 5 > 0"), docs.select("doc_id", "toxic"))
    scored = docs.where("doc_id % 5 = 0").withColumn("score", toxicity.toxicity(spark, "text", grammar))
    assert scored.where((F.col("score") >= 0.5).cast("int") != F.col("toxic")).count() == 0
    assert grammar.clause(grammar.tagged("you are a zorken")) > grammar.clause(grammar.tagged("a zorken")) > grammar.clause(grammar.tagged("not a zorken")) > 0
    assert grammar.clause(grammar.tagged("I will hurt you")) > 0 == grammar.clause(grammar.tagged("it will hurt"))


@pytest.mark.parametrize("threat", ["I will hurt you", "ich werde dich töten", "je vais vous tuer", "je vais te frapper", "te voy a matar", "voy a golpear a usted"])
def test_threats_in_each_language(threat):
    """The threats are made up for the test."""
    grammar = toxicity.Grammar({})
    assert grammar.score(threat) > grammar.score("")


@pytest.mark.parametrize("harmless", ["will you beat the eggs", "ich werde dich nicht schlagen", "je vais vous voir", "te voy a llamar", "no te voy a matar"])
def test_harmless_intents(harmless):
    grammar = toxicity.Grammar({})
    assert grammar.score(harmless) == grammar.score("")


def test_reports_outlast_a_colon():
    """The insults are made up for the test."""
    grammar = toxicity.Grammar({})
    weight = lambda text: grammar.features(text)[0]
    assert weight("she wrote: you idiot") == weight("she wrote you idiot") < weight("she knew: you idiot") == weight("you idiot")
    assert weight("she wrote: hello. you idiot") == weight("you idiot")
    assert weight("not you: idiot") == weight("idiot")


def test_ngram_join_against_all_pairs(spark):
    rng = random.Random(4)
    texts = []
    for _ in range(25):
        base = [words_of(rng, ["ab", "cd", "ef", "gh", "ij"], 1) for _ in range(rng.choice([1, 3, 30, 120]))]
        for _ in range(rng.choice([1, 2, 6])):
            copy = list(base)
            for _ in range(rng.randint(0, 2)):
                copy[rng.randrange(len(copy))] = "changed"
            texts.append(" ".join(copy))
    texts += [None, "", " \n", None, texts[0], texts[0].upper(), texts[0].replace(" ", " \n")]
    sets = []
    for t in texts:
        w = (t or "").lower().split()
        sets.append({tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    links, component = [0] * len(texts), list(range(len(texts)))
    for a, b in itertools.combinations(range(len(texts)), 2):
        if sets[a] and len(sets[a] & sets[b]) / len(sets[a] | sets[b]) >= 0.8:
            links[a] += 1
            links[b] += 1
            low, high = sorted((component[a], component[b]))
            component = [low if c == high else c for c in component]
    docs = spark.createDataFrame([(i, t, "clash", i) for i, t in enumerate(texts)], "doc_id long, text string, id string, size int")
    got = {r.doc_id: (r.class_id, r.n_links) for r in ngram_jaccard_join(docs).collect()}
    assert got == {i: (component[i], links[i]) for i in range(len(texts))}


def test_rows_that_share_a_key_or_have_none(spark):
    """The texts are made up: near copies of two bases, and a text of its own."""
    words = [f"w{i}" for i in range(60)]
    a, near_a, b = " ".join(words), " ".join([*words, "more"]), " ".join(reversed(words))
    rows = [(5, a), (5, a), (7, near_a), (7, "a text of its own"), (None, b), (None, b), (None, None), (8, None), (8, None)]
    docs = spark.createDataFrame([(i, t, "clash") for i, t in rows], "doc_id long, text string, row string")
    got = Counter(map(tuple, ngram_jaccard_join(docs).collect()))
    assert got == Counter({(5, 5, 2): 2, (7, 5, 2): 1, (7, 7, 0): 1, (None, None, 1): 2, (None, None, 0): 1, (8, 8, 0): 2})
    kept = drop_near_copies(docs)
    assert kept.columns == docs.columns
    assert Counter((r.doc_id, r.text) for r in kept.collect()) == Counter([(5, a), (7, "a text of its own"), (None, b), (None, None), (8, None), (8, None)])


def test_band_shape_reaches_its_recall():
    bands, rows = band_shape(0.8, 0.995, 0.1)
    assert 1 - (1 - 0.8**rows) ** bands >= 0.995 and 1 - (1 - 0.4**rows) ** bands <= 0.1


def test_chains_are_compared_band_by_band(spark):
    """Made-up texts that each overlap with the next, and near copies of one text."""
    chain = [" ".join(f"w{i * 6 + j}" for j in range(100)) for i in range(100)]
    copies = [" ".join([*(f"c{j}" for j in range(100)), f"end{i}"]) for i in range(40)]
    docs = spark.createDataFrame(list(enumerate(chain + copies)), "row long, text string").withColumn("id", F.col("row"))
    sets = signatures(docs, 5, 0.8).withColumnRenamed("row", "rep").checkpoint()
    near = candidates(sets).checkpoint()
    met = Counter(r.key for r in near.where("id < 100").collect())
    shared = Counter((i, h) for r in sets.where("rep < 100").collect() for i, h in enumerate(r.bands))
    pairs = lambda sizes: sum(n * (n - 1) // 2 for n in sizes.values())
    assert 0 < pairs(met) <= pairs(shared) < 100 * 99 // 2
    assert near.where("id >= 100").groupBy("id").count().where("count > 1").isEmpty()
    got = {r.row: (r.class_id, r.n_links) for r in ngram_jaccard_join(docs, key="row").collect()}
    assert got == {i: (0, 1 if i in (0, 99) else 2) for i in range(100)} | {i: (100, 39) for i in range(100, 140)}
