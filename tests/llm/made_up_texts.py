"""Synthetic test documents: random syllables with injected duplicates and edge cases."""

import random

DOCUMENTS_DDL = "doc_id long, text string, lang string, source string, n_chars long"

SYLLABLES = {
    "aa": "ta ko mi ra su ne to ka yo ri".split(),
    "bb": "sch ung ein ber lich ge ver kei tz ü".split(),
    "cc": "eau ou ré ment que lle oi an çe è".split(),
    "dd": "да не то ра ми по ст ов ка ли".split(),
}

EDGE_CASE_ROWS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\n "),
    (9004, "One"),
    (9005, "12 34 !?"),
    (9006, "a repeated row with the same id"),
    (9006, "a repeated row with the same id"),
    (9007, "one id"),
    (9007, "but two texts"),
    (None, "a row without an id"),
    (None, None),
    (
        -3,
        "ÉCOLE école naïve 𝔘𝔫𝔦 日本語 <|endoftext|>  two  spaces \n\n x\x00y\x0bz\x1cw ",
    ),
]

# Names that the operators use for intermediate or output columns.
CONFLICTING_COLUMNS = "row count id_hash text_hash fingerprint data start unique twin decision n _salt".split()


def prose(seed, n_words: int, lang: str = "aa") -> str:
    rng = random.Random(f"{seed} {lang}")
    words = (
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(n_words)
    )
    return " ".join(words)


def make_clustered_fingerprints(rng, n_clusters: int, n: int) -> list[int]:
    values = [rng.getrandbits(64) for _ in range(n_clusters)]
    while len(values) < n:
        flipped_bits = rng.sample(range(64), rng.randint(1, 4))
        values.append(rng.choice(values) ^ sum(1 << bit for bit in flipped_bits))
    return sorted(set(values))


def make_texts_df(spark, rows, partitions: int = 3):
    return spark.createDataFrame(rows, "doc_id long, text string").coalesce(partitions)


def with_conflicting_columns(df):
    return df.selectExpr("*", *(f"'mine' AS `{name}`" for name in CONFLICTING_COLUMNS))
