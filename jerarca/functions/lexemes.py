"""Spanish search lexemes: word splitting, stop words and Snowball stemming.

Words are maximal runs of Unicode letters or digits, lower-cased and numbered
from 1. Stop words (the Snowball Spanish list, as shipped with Spark ML) are
dropped but keep their position. Other words are reduced to their Snowball
Spanish stem; words made only of digits stay as they are.

Stemming is a per-word helper. Tables apply it to their distinct vocabulary
through a vectorised pandas UDF and join the stems back, so each distinct word
is stemmed once however often it occurs.
"""

from __future__ import annotations

import functools

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

WORD_PATTERN = r"[\p{L}\p{Nd}]+"

_VOWELS = set("aeiouáéíóúü")

# Suffix lists of the Snowball Spanish stemmer, step by step.
_PRONOUNS = ["me", "se", "sela", "selo", "selas", "selos", "la", "le", "lo", "las", "les", "los",
             "nos"]
_PRONOUN_VERB_ACCENTED = {"iéndo": "iendo", "ándo": "ando", "ár": "ar", "ér": "er", "ír": "ir"}
_PRONOUN_VERB_PLAIN = ["ando", "iendo", "ar", "er", "ir"]
_STEP1_R2_DELETE = ["anza", "anzas", "ico", "ica", "icos", "icas", "ismo", "ismos", "able", "ables",
                    "ible", "ibles", "ista", "istas", "oso", "osa", "osos", "osas", "amiento",
                    "amientos", "imiento", "imientos"]
_STEP1_IC = ["adora", "ador", "ación", "adoras", "adores", "aciones", "ante", "antes", "ancia",
             "ancias"]
_STEP1_LOG = ["logía", "logías"]
_STEP1_U = ["ución", "uciones"]
_STEP1_ENTE = ["encia", "encias"]
_STEP1_IDAD = ["idad", "idades"]
_STEP1_IV = ["iva", "ivo", "ivas", "ivos"]
_STEP2A = ["ya", "ye", "yan", "yen", "yeron", "yendo", "yo", "yó", "yas", "yes", "yais", "yamos"]
_STEP2B_GU = ["en", "es", "éis", "emos"]
_STEP2B = [
    "arían", "arías", "arán", "arás", "aríais", "aría", "aréis", "aríamos", "aremos", "ará", "aré",
    "erían", "erías", "erán", "erás", "eríais", "ería", "eréis", "eríamos", "eremos", "erá", "eré",
    "irían", "irías", "irán", "irás", "iríais", "iría", "iréis", "iríamos", "iremos", "irá", "iré",
    "aba", "ada", "ida", "ía", "ara", "iera", "ad", "ed", "id", "ase", "iese", "aste", "iste", "an",
    "aban", "ían", "aran", "ieran", "asen", "iesen", "aron", "ieron", "ado", "ido", "ando", "iendo",
    "ió", "ar", "er", "ir", "as", "abas", "adas", "idas", "ías", "aras", "ieras", "ases", "ieses",
    "ís", "áis", "abais", "íais", "arais", "ierais", "aseis", "ieseis", "asteis", "isteis", "ados",
    "idos", "amos", "ábamos", "íamos", "imos", "áramos", "iéramos", "iésemos", "ásemos",
]
_STEP3_RV = ["os", "a", "o", "á", "í", "ó"]
_STEP3_E = ["e", "é"]
_ACCENTS = str.maketrans("áéíóú", "aeiou")


def _regions(w: str) -> tuple[int, int, int]:
    """RV, R1 and R2 start positions of a word."""
    n = len(w)

    def is_v(i):
        return w[i] in _VOWELS

    def gopast_vowel(i):
        while i < n and not is_v(i):
            i += 1
        return i + 1 if i < n else None

    def gopast_consonant(i):
        while i < n and is_v(i):
            i += 1
        return i + 1 if i < n else None

    rv = n
    if n >= 2:
        if is_v(0):
            if not is_v(1):
                p = gopast_vowel(2)
            else:
                p = gopast_consonant(1)
        else:
            if not is_v(1):
                p = gopast_vowel(2)
            else:
                p = 3 if n >= 3 else None
        if p is not None:
            rv = min(p, n)
    r1 = r2 = n
    p = gopast_vowel(0)
    if p is not None:
        p = gopast_consonant(p)
        if p is not None:
            r1 = p
            q = gopast_vowel(p)
            if q is not None:
                q = gopast_consonant(q)
                if q is not None:
                    r2 = q
    return rv, r1, r2


def _longest(w: str, suffixes, lower_bound: int = 0) -> str | None:
    """The longest suffix of ``w`` in ``suffixes`` starting at or after ``lower_bound``."""
    best = None
    for s in suffixes:
        if w.endswith(s) and len(w) - len(s) >= lower_bound and (best is None or len(s) > len(best)):
            best = s
    return best


def _step0(w, rv):
    pron = _longest(w, _PRONOUNS)
    if pron is None:
        return w
    stem = w[: -len(pron)]
    verb = _longest(stem, list(_PRONOUN_VERB_ACCENTED) + _PRONOUN_VERB_PLAIN + ["yendo"])
    if verb is None or len(stem) - len(verb) < rv:
        return w
    if verb in _PRONOUN_VERB_ACCENTED:
        return stem[: -len(verb)] + _PRONOUN_VERB_ACCENTED[verb]
    if verb == "yendo":
        return stem if stem[: -len(verb)].endswith("u") else w
    return stem


def _step1(w, r1, r2):
    """Standard suffixes; returns the new word, or None when nothing was removed."""
    groups = [_STEP1_R2_DELETE, _STEP1_IC, _STEP1_LOG, _STEP1_U, _STEP1_ENTE, ["amente"],
              ["mente"], _STEP1_IDAD, _STEP1_IV]
    suf = _longest(w, [s for g in groups for s in g])
    if suf is None:
        return None
    start = len(w) - len(suf)
    if suf == "amente":
        if start < r1:
            return None
        w = w[:start]
        if w.endswith("iv") and len(w) - 2 >= r2:
            w = w[:-2]
            if w.endswith("at") and len(w) - 2 >= r2:
                w = w[:-2]
        else:
            for s in ("os", "ic", "ad"):
                if w.endswith(s) and len(w) - 2 >= r2:
                    w = w[:-2]
                    break
        return w
    if start < r2:
        return None
    if suf in _STEP1_R2_DELETE:
        return w[:start]
    if suf in _STEP1_IC:
        w = w[:start]
        if w.endswith("ic") and len(w) - 2 >= r2:
            w = w[:-2]
        return w
    if suf in _STEP1_LOG:
        return w[:start] + "log"
    if suf in _STEP1_U:
        return w[:start] + "u"
    if suf in _STEP1_ENTE:
        return w[:start] + "ente"
    if suf == "mente":
        w = w[:start]
        for s in ("ante", "able", "ible"):
            if w.endswith(s):
                if len(w) - len(s) >= r2:
                    w = w[: -len(s)]
                break
        return w
    if suf in _STEP1_IDAD:
        w = w[:start]
        for s in ("abil", "ic", "iv"):
            if w.endswith(s):
                if len(w) - len(s) >= r2:
                    w = w[: -len(s)]
                break
        return w
    w = w[:start]  # iva, ivo, ivas, ivos
    if w.endswith("at") and len(w) - 2 >= r2:
        w = w[:-2]
    return w


def _step2a(w, rv):
    suf = _longest(w, _STEP2A, rv)
    if suf is None or not w[: -len(suf)].endswith("u"):
        return None
    return w[: -len(suf)]


def _step2b(w, rv):
    suf = _longest(w, _STEP2B_GU + _STEP2B, rv)
    if suf is None:
        return w
    w = w[: -len(suf)]
    if suf in _STEP2B_GU and w.endswith("gu"):
        w = w[:-1]
    return w


def _step3(w, rv):
    suf = _longest(w, _STEP3_RV + _STEP3_E)
    if suf is None or len(w) - len(suf) < rv:
        return w
    w = w[: -len(suf)]
    if suf in _STEP3_E and w.endswith("gu") and len(w) - 1 >= rv:
        w = w[:-1]
    return w


def spanish_stem(word: str) -> str:
    """Snowball Spanish stem of a lower-case word."""
    if word is None or len(word) < 2:
        return word and word.translate(_ACCENTS)
    rv, r1, r2 = _regions(word)
    w = _step0(word, rv)
    done = _step1(w, r1, r2)
    if done is None:
        done = _step2a(w, rv)
        if done is None:
            done = _step2b(w, rv)
    w = _step3(done, rv)
    return w.translate(_ACCENTS)


@functools.lru_cache(maxsize=1)
def spanish_stop_words() -> tuple[str, ...]:
    """The Snowball Spanish stop-word list shipped with Spark ML."""
    from pyspark.ml.feature import StopWordsRemover
    return tuple(StopWordsRemover.loadDefaultStopWords("spanish"))


def word_lexeme(word: str) -> str | None:
    """The lexeme of one lower-cased word: None for a stop word, digits unchanged."""
    if word in spanish_stop_words():
        return None
    if word.isdigit():
        return word
    return spanish_stem(word)


def positioned_lexemes(text: str) -> list[tuple[int, str]]:
    """Lexemes of a short text (such as a search phrase) with their positions from 1.

    Stop words are removed but keep their position.
    """
    import regex
    words = enumerate(regex.findall(r"[\p{L}\p{Nd}]+", text or ""), 1)
    found = [(place, word_lexeme(word.lower())) for place, word in words]
    return [(place, lexeme) for place, lexeme in found if lexeme is not None]


def text_lexemes(text: str) -> list[str]:
    """Lexemes of a short text (such as a search term), stop words removed."""
    return [lexeme for _, lexeme in positioned_lexemes(text)]


@F.pandas_udf(StringType())
def stem_words(words: pd.Series) -> pd.Series:
    """Vectorised Snowball stems of lower-case words."""
    return words.map(lambda w: None if w is None else (w if w.isdigit() else spanish_stem(w)))


def positioned_words(df: DataFrame, key: str, text: Column) -> DataFrame:
    """(key, pos, word): the lower-cased words of ``text`` with 1-based positions."""
    words = F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)
    return (df.select(key, F.posexplode(words).alias("_pos", "_word"))
            .select(key, (F.col("_pos") + 1).cast("int").alias("pos"),
                    F.lower("_word").alias("word")))


def postings(df: DataFrame, key: str, text: Column) -> DataFrame:
    """(key, lexeme, positions): distinct lexemes of ``text`` per row with ascending positions."""
    spark = df.sparkSession
    words = positioned_words(df, key, text)
    stops = spark.createDataFrame([(w,) for w in spanish_stop_words()], "stop string")
    kept = words.join(F.broadcast(stops), words["word"] == F.col("stop"), "left_anti")
    vocabulary = kept.select("word").distinct()
    stems = vocabulary.select(F.col("word").alias("_w"), stem_words("word").alias("lexeme"))
    lexed = kept.join(stems, kept["word"] == F.col("_w"), "inner")
    return (lexed.groupBy(key, "lexeme")
            .agg(F.sort_array(F.collect_list("pos")).alias("positions")))
