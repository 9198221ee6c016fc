"""Made-up documents for the tests: random words with shared passages, copies and odd rows."""

import random
import re

from pyspark.sql import DataFrame, SparkSession

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, found int, rest string"


def texts(seed: int = 1, n: int = 60) -> dict[int, str | None]:
    draw = random.Random(seed)
    words = ["".join(draw.choice("abcdeéß") for _ in range(draw.randint(1, 6))) for _ in range(300)]
    passage = " ".join(draw.choice(words) for _ in range(60))
    rows: dict[int, str | None] = {0: None, 1: "", 2: " \n\t", 3: "one", 4: "One", 5: "x" * 3000, 6: "same " * 400}
    for i in range(7, n):
        own = [draw.choice(words) for _ in range(draw.randint(5, 150))]
        if i % 3 == 0:
            own.insert(draw.randrange(len(own)), passage)
        rows[i] = "\n".join(" ".join(own[k:k + 12]) for k in range(0, len(own), 12))
        if i % 5 == 0:
            near = rows[i - 1].split(" ")
            near[draw.randrange(len(near))] = "edited"
            rows[i] = " ".join(near)
        if i % 7 == 0:
            rows[i] = rows[7]
    return rows


def table(spark: SparkSession, rows: dict[int, str | None]) -> DataFrame:
    """The documents with further columns whose names the operators use themselves, in three parts."""
    return spark.createDataFrame([(k, t, "en" if k % 2 else None, k, "r") for k, t in rows.items()], SCHEMA).repartition(3)
