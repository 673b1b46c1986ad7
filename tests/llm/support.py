"""A small made-up corpus with odd rows, shared by the operator tests."""

import os
import random
import re

from pyspark.sql import types as T

SCHEMA = T.StructType([T.StructField("doc_id", T.LongType()), T.StructField("text", T.StringType()),
                       T.StructField("lang", T.StringType()), T.StructField("source", T.StringType()),
                       T.StructField("n_chars", T.LongType()), T.StructField("id", T.StringType()),
                       T.StructField("word", T.StringType()), T.StructField("node", T.LongType())])


def tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def corpus(n: int = 60, seed: int = 3) -> list[tuple]:
    """Random texts with near and exact copies, NULLs, empty and blank texts, repeated rows and ids, one long text."""
    rng = random.Random(seed)
    words = ["".join(rng.choice("abdeinorst") for _ in range(rng.randint(1, 8))) for _ in range(300)]
    rows = []
    for k in range(n):
        text = " ".join(rng.choice(words).capitalize() if rng.random() < 0.1 else rng.choice(words)
                        for _ in range(rng.randint(1, 150)))
        if k % 5 == 4:
            text = rows[k - 2][1]
        if k % 5 == 3 and len(text) > 20:
            text = rows[k - 1][1] + " " + rng.choice(words)
        rows.append((k, text.replace(" s", "\ns"), rng.choice(["en", "de"]), f"site{k % 7}", len(text), "x", "y", k))
    odd = ["", None, "   \n\t ", "one", "Two Words", "  wide  spaces\r\n\r\n  and  tabs\t\tend ", "Été 東京 🙂🙂 ﷽ é",
           "a <|endoftext|> b  <|endoftext|>c<|startoftext|>", "x" * 3000, "=" * 90 + " " * 40 + "\n" * 9 + "'s 'll 12 1234"]
    rows += [(n + k, text, None, None, None, None, None, None) for k, text in enumerate(odd)]
    rows += [rows[0], rows[0], (None, rows[7][1], "en", "site1", 1, "x", "y", 1), (None, None, None, None, None, None, None, None),
             (5, "another text under a used id", "en", "site1", 1, "x", "y", 1),
             (n + 50, " ".join(rng.choice(words) for _ in range(20_000)), "en", "site9", 1, "x", "y", 1)]
    return rows


def frame(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def fold(text):
    """A-Z as a-z, other letters as they are."""
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def multiset(rows):
    return sorted(map(tuple, rows), key=repr)
