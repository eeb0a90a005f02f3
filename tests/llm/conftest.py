import random

import pytest

SYLLABLES = "ka to ri mu sen lo pa vi dor ne".split()


def sentence(rng, n):
    return " ".join("".join(rng.choices(SYLLABLES, k=rng.randint(1, 3))) for _ in range(n))


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Invented texts with nulls, copies, repeated rows, a long text and columns whose names could clash."""
    rng = random.Random(3)
    texts = [sentence(rng, rng.randint(1, 60)) for _ in range(30)]
    texts += [None, "", " \n\t", "ka", "12 !!", texts[0], texts[1], texts[1] + " ka", sentence(rng, 9000), "é ß 漢字."]
    rows = [(i, t, rng.choice(["xx", "yy", None]), rng.choice(["s1", None]), -1, "c") for i, t in enumerate(texts)]
    rows += [rows[3], (None, texts[4], "xx", "s1", -1, "c"), (None, None, None, None, None, None)]
    schema = "doc_id bigint, text string, lang string, source string, fingerprint int, component_id string"
    return spark.createDataFrame(rows, schema).repartition(3)
