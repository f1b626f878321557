"""Small tables for the tests of the corpus operators.  All their texts are made up."""

WORDS = "river stone amber cloud forest lantern meadow harbor copper velvet signal orchard winter saddle mirror thunder".split()


def prose(seed: int, n: int) -> str:
    """``n`` words that follow from ``seed``."""
    found = []
    for _ in range(n):
        seed = (seed * 1103515245 + 12345) % (1 << 31)
        found.append(WORDS[seed >> 16 & 15] + WORDS[seed >> 20 & 15][:3])
    return " ".join(found)


def documents(spark, texts):
    """Documents numbered from 0, with columns whose names operators might use themselves."""
    rows = [(i, t, "en", "data", i) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, data string, hit long")
