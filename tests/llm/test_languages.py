"""Letter models: exact chances on a small example, and languages of held-out texts."""

from collections import Counter, defaultdict

import numpy as np
import pytest

from chanscope.llm import languages


def counted(words):
    counts = Counter(languages.padded(w)[i:i + languages.ORDER]
                     for w in words for i in range(len(w) + 1))
    return list(counts), np.array(list(counts.values()))


def plain_chance(sequences, counts, context, letter):
    """Interpolated Kneser-Ney by its definition, with dictionaries."""
    levels = {languages.ORDER: dict(zip(sequences, counts.tolist()))}
    for order in range(languages.ORDER - 1, 0, -1):
        levels[order] = Counter(s[1:] for s in levels[order + 1])
    chance = 1 / (len(set("".join(sequences))) + 1)
    for order in range(1, languages.ORDER + 1):
        level = levels[order]
        once, twice = (sum(n == k for n in level.values()) for k in (1, 2))
        discount = once / (once + 2 * twice) if once and twice else 0.5
        followers = defaultdict(dict)
        for s, n in level.items():
            followers[s[:-1]][s[-1]] = n
        own = followers.get(context[len(context) - order + 1:])
        if own:
            total = sum(own.values())
            chance = (max(own.get(letter, 0) - discount, 0)
                      + sum(min(n, discount) for n in own.values()) * chance) / total
    return chance


def test_chances_follow_the_definition():
    sequences, counts = counted("the cat sat on the mat that the hat had then banana".split())
    identifier = languages.Identifier({"en": (sequences, counts)})
    for word in ("that", "the", "hats", "banan", "zebra", "é"):
        losses, sizes = identifier.rate([word])
        text = languages.padded(word)
        expected = [-np.log2(plain_chance(sequences, counts, text[i - 4:i], text[i]))
                    for i in range(4, len(text))]
        assert sizes[0] == len(word) + 1
        assert losses[0, 0] == pytest.approx(np.mean(expected))
    alphabet = set("".join(sequences)) | {"?"}
    assert sum(plain_chance(sequences, counts, "  th", c) for c in alphabet) == pytest.approx(1)


def test_held_out_texts(spark, data_root):
    root = f"{data_root}/sf0.01"
    rows = languages.document_languages(spark, root).collect()
    truth = {r.doc_id: r.lang for r in spark.read.parquet(f"{root}/documents.parquet")
             .select("doc_id", "lang").collect()}
    assert len(rows) == len(truth)
    for held in (True, False):
        part = [r for r in rows if r.held_out == held]
        right = [r.lang_pred == truth[r.doc_id] for r in part]
        assert np.mean(right) > 0.97
        assert np.mean([r.score for r in part if r.lang_pred == truth[r.doc_id]]) > 0.9


def test_unlearned_language_scores_low(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").select("doc_id", "text", "lang")
    identifier = languages.fit(docs.where("lang <> 'es'"))
    found = languages.identify(docs, identifier).select("lang", "language").collect()
    spanish, others = ([r.language.score for r in found if (r.lang == "es") == x] for x in (True, False))
    assert np.median(spanish) < 0.3 < 0.9 < np.median(others)


def test_odd_rows(spark):
    schema = "doc_id int, text string, lang string, language string"
    words = {"en": "the small house stands near the old river", "de": "das kleine haus steht am alten fluss"}
    rows = [(i, words[x] * (1 + i % 3), x, "z") for i, x in enumerate(["en", "de"] * 40)]
    odd = [(100, None, "en", None), (101, "", "de", None), (102, "12 .. 🙂", None, None),
           (None, words["de"], "de", None), (103, "HOUSE", None, None), (103, "HOUSE", None, None),
           (104, "das Haus " * 50_000, None, None), (105, "水水" * 9000, None, None)]
    docs = spark.createDataFrame(rows + odd, schema)
    found = [r.language for r in languages.identify(docs, languages.fit(docs)).collect()]
    assert [f.lang for f in found[:80]] == ["en", "de"] * 40
    assert [f.lang for f in found[80:87]] == ["und", "und", "und", "de", "en", "en", "de"]
    assert found[87].lang in words and found[87].loss > found[0].loss
    assert all(0 <= f.score <= 1 for f in found)


def test_nothing_to_learn_from(spark):
    empty = spark.createDataFrame([], "doc_id int, text string, lang string")
    some = spark.createDataFrame([(1, "house", None)], "doc_id int, text string, lang string")
    assert languages.identify(empty, languages.fit(empty)).collect() == []
    assert languages.identify(some, languages.fit(some)).first().language.lang == "und"
