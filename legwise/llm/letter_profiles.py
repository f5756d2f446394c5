"""Language identification with hyperdimensional letter profiles.

Every letter has a fixed random vector of +1 and -1. The vector of three
letters in a row is the product of their vectors, each rotated by its place;
a text's profile is the sum of the vectors of all its letter triples, and a
language's profile is the sum over its training texts. A text gets the
language whose profile has the largest cosine with its own.

Characters that are not letters count as one gap, whatever their number.
Letters are told apart up to code point 2047 (Latin, Greek, Cyrillic, Hebrew,
Arabic); those beyond share vectors.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LETTERS = 2048
DIMENSION = 512
UNKNOWN = "und"
#: Letter triples whose vectors are held at once.
SLICE = 4096
#: Training texts whose triples are counted together.
TEXTS = 100


@lru_cache(maxsize=1)
def _letter_slots() -> np.ndarray:
    """The vector number of each code point; 0 for all that are not letters."""
    return np.fromiter((1 + (c - 1) % (LETTERS - 1) if chr(c).isalpha() else 0 for c in range(0x110000)), np.int64, 0x110000)


@lru_cache(maxsize=1)
def _letter_vectors() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each letter's vector at the first, second and third place of a triple."""
    third = np.random.default_rng(20).choice(np.array([-1, 1], np.int8), (LETTERS, DIMENSION))
    return np.roll(third, 2, axis=1), np.roll(third, 1, axis=1), third


def letter_triples(text: str) -> np.ndarray:
    """All triples of letters and gaps of a text, each as one number."""
    letters = _letter_slots()[np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "surrogatepass"), np.uint32)]
    letters = letters[np.append(True, (letters[1:] != 0) | (letters[:-1] != 0))]
    if not letters.any():
        return letters[:0]
    return (letters[:-2] * LETTERS + letters[1:-1]) * LETTERS + letters[2:]


def bundle(triples: np.ndarray) -> np.ndarray:
    """The sum of the vectors of all given triples."""
    first, second, third = _letter_vectors()
    total = np.zeros(DIMENSION)
    kinds, counts = np.unique(triples, return_counts=True)
    for at in range(0, len(kinds), SLICE):
        k = kinds[at : at + SLICE]
        vectors = first[k // LETTERS**2]
        vectors *= second[k // LETTERS % LETTERS]
        vectors *= third[k % LETTERS]
        total += counts[at : at + SLICE].astype(np.float32) @ vectors.astype(np.float32)
    return total


def learn_profiles(docs: DataFrame, text: str = "text", lang: str = "lang") -> dict[str, np.ndarray]:
    """One profile per language, from all rows with a text and a language.

    Each task adds up the texts it reads and hands on one vector per language;
    the driver receives ``DIMENSION`` sums per language.
    """

    def add_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for name, texts in batch.groupby("lang")["text"]:
                for at in range(0, len(texts), TEXTS):
                    found = np.concatenate([letter_triples(t) for t in texts.iloc[at : at + TEXTS]])
                    sums[name] = sums.get(name, 0) + np.rint(bundle(found)).astype(np.int64)
        if sums:
            yield pd.DataFrame({"lang": list(sums), "profile": list(sums.values())})

    rows = (
        docs.select(F.col(text).alias("text"), F.col(lang).alias("lang"))
        .dropna()
        .mapInPandas(add_up, "lang string, profile array<bigint>")
        .select("lang", F.posexplode("profile").alias("at", "value"))
        .groupBy("lang", "at")
        .agg(F.sum("value").alias("value"))
        .collect()
    )
    profiles = {r["lang"]: np.zeros(DIMENSION) for r in rows}
    for r in rows:
        profiles[r["lang"]][r["at"]] = r["value"]
    return {k: v / np.linalg.norm(v) for k, v in sorted(profiles.items()) if v.any()}


def language_of(text: Column, profiles: dict[str, np.ndarray]) -> Column:
    """A struct of ``lang`` and ``score`` (cosine, 0 to 1) for each text.

    A text that is null or has no letter gets ``und`` with score 0, as does
    every text when no language was learned. Equal cosines go to the language
    that comes first by name.
    """
    names, matrix = list(profiles), np.array(list(profiles.values())).reshape(-1, DIMENSION)

    @F.pandas_udf("lang string, score double")
    def nearest(texts: pd.Series) -> pd.DataFrame:
        found = []
        for t in texts:
            triples = letter_triples(t) if t is not None else ()
            if not len(triples) or not names:
                found.append((UNKNOWN, 0.0))
                continue
            own = bundle(triples)
            cosines = matrix @ own / max(np.linalg.norm(own), 1e-9)
            best = int(np.argmax(cosines))
            found.append((names[best], float(np.clip(cosines[best], 0, 1))))
        return pd.DataFrame(found, columns=["lang", "score"])

    return nearest(text)
