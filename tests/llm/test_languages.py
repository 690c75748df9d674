import random

from pyspark.sql import functions as F

from lotwise.llm import languages

# Invented languages, each with syllables of its own and some in common.
SYLLABLES = {"aa": "ba ke lo mi tu sha".split(), "bb": "zor vek gul mi tu ñi".split(), "cc": "éla ouè ba ke rri sse".split()}


def text(rng, lang, words=60):
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=3)) for _ in range(words)).capitalize()


def test_held_out_texts(spark):
    rng = random.Random(1)
    known = [(text(rng, lang), lang) for lang in SYLLABLES for _ in range(40)] + [(None, "aa"), ("ba", None), ("...", "dd")]
    filters = languages.train(spark.createDataFrame(known, "text string, lang string"))
    assert sorted(filters.langs) == ["aa", "bb", "cc"]
    new = [(text(rng, lang, words), lang) for lang in SYLLABLES for words in (8, 60, 60_000)]
    odd = [(None, "und"), ("", "und"), ("12 !? ٣", "und"), ("日本語", filters.langs[0])]
    docs = spark.createDataFrame(new + odd, "text string, expected string")
    found = docs.select("text", "expected", languages.language(spark, F.col("text"), filters).alias("f")).collect()
    assert [r.f.lang for r in found] == [r.expected for r in found]
    assert all(r.f.score > 0.5 for r in found[:9]) and all(r.f.score == 0 for r in found[9:])


def test_more_languages_than_bits_in_a_word():
    grams = {str(i): languages.np.arange(i * 1000, i * 1000 + 50) for i in range(70)}
    filters = languages.build_filters(grams)
    held = filters.holders(languages.np.array([3_010, 69_049], languages.np.uint64))
    assert held[0, 0] >> languages.np.uint64(3) & languages.np.uint64(1) and held[1, 1] >> languages.np.uint64(5) & languages.np.uint64(1)


def test_nothing_learned(spark):
    filters = languages.train(spark.createDataFrame([], "text string, lang string"))
    docs = spark.createDataFrame([("words",)], "text string")
    assert docs.select(languages.language(spark, F.col("text"), filters).alias("f")).first().f.lang == "und"
