"""Quality rules that clean a text line by line before they judge the document.

Each line is tested for missing punctuation, for navigation (separators between
short items, or symbols instead of prose) and for boilerplate phrases.  Lines
that fail go, and a document that loses too much of its text goes with them.
All of it is column expressions, evaluated row by row without a shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLANKS = " \t\n\u000b\f\r"
_BLANK_RUN = r"[\x20\x09-\x0D]+"
#: Words in the windows whose repetition counts.
WINDOW_WORDS = 5
MIN_WORDS = 10
#: Percent of words in repeated windows beyond which a text is rejected.
MAX_REPEATED_PERCENT = 20
#: Share of a text's characters that its failing lines may hold.
MAX_LOST = 0.5
#: A line of more words than this should hold a sentence mark somewhere.
UNPUNCTUATED_WORDS = 12
#: Phrases of web pages' frames, in English, German, French and Spanish.
BOILERPLATE = (
    "all rights reserved", "accept all cookies", "we use cookies", "cookie policy", "privacy policy", "terms of use", "terms of service",
    "enable javascript", "javascript is disabled", "subscribe to our newsletter", "sign up for our newsletter", "click here to", "skip to content",
    "share on facebook", "share on twitter", "read more", "lorem ipsum",
    "alle rechte vorbehalten", "alle cookies akzeptieren", "wir verwenden cookies", "datenschutzerklärung", "nutzungsbedingungen", "javascript aktivieren",
    "newsletter abonnieren", "zum inhalt springen", "auf facebook teilen", "mehr lesen", "weiterlesen",
    "tous droits réservés", "accepter tous les cookies", "nous utilisons des cookies", "politique de confidentialité", "conditions d'utilisation", "activer javascript",
    "inscrivez-vous à notre newsletter", "aller au contenu", "partager sur facebook", "lire la suite", "en savoir plus",
    "todos los derechos reservados", "aceptar todas las cookies", "utilizamos cookies", "política de privacidad", "política de cookies", "condiciones de uso", "habilitar javascript",
    "suscríbete a nuestro boletín", "saltar al contenido", "compartir en facebook", "leer más",
)


def _count(text: Column, pattern: str) -> Column:
    return F.regexp_count(text, F.lit(pattern))


def line_fails(line: Column) -> Column:
    """True for a line that is not prose: unpunctuated, navigation, mostly symbols, or boilerplate.  Lines without a word pass."""
    words = _count(line, r"[^\x20\x09-\x0D]+")
    no_mark = (words > UNPUNCTUATED_WORDS) & ~line.rlike(r"[.!?:;,…。！？]")
    navigation = _count(line, r"(?:^|\s)[|>»•·](?=\s|$)") * 4 >= F.greatest(words, F.lit(8))
    symbols = _count(line, r"[#*$%&|<>{}\[\]\\^~=_@]") * 8 > F.length(line)
    boilerplate = (words <= 25) & line.rlike("(?iu)" + "|".join(BOILERPLATE))
    return no_mark | navigation | symbols | boilerplate


def _has_equal_neighbour(window: Column, i: Column) -> Column:
    """In windows sorted by hash, equal ones stand side by side."""
    return F.coalesce(F.get("placed", i - 1)["h"] == window["h"], F.lit(False)) | F.coalesce(F.get("placed", i + 1)["h"] == window["h"], F.lit(False))


def judge_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Counts, verdict and cleaned text for each row of ``docs``.

    Columns: ``<id_col>, n_words, word_chars, n_symbols, n_dup_lines,
    n_repeat_words, base_failed, lost_share, kept, clean_text``.  A text fails
    outright with fewer than ten words, or when over a fifth of its words lie
    in five-word windows that it repeats.  Otherwise it is kept if the lines
    that fail their tests hold at most half of its characters.
    ``clean_text`` is the text without those lines.

    A null text counts as empty and is rejected.  Repeated rows and null ids
    are judged like any others; other columns are ignored.
    """
    size = WINDOW_WORDS
    plain = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    split = plain.select("id", "text", F.array_remove(F.split("text", _BLANK_RUN), "").alias("words"), F.split("text", "\n").alias("lines"))
    hashed = split.select(
        "id", "text",
        F.size("words").alias("n_words"), F.length(F.array_join("words", "")).alias("word_chars"),
        F.transform("words", lambda w: F.xxhash64(w)).alias("hashes"),
        F.filter("lines", lambda line: F.btrim(line, F.lit(BLANKS)) != "").alias("worded"),
        F.filter("lines", lambda line: ~line_fails(line)).alias("passed"),
    )
    steps = F.sequence(F.lit(1), F.col("n_words") - (size - 1))
    windowed = hashed.select(
        "id", "text", "n_words", "word_chars", (F.size("worded") - F.size(F.array_distinct("worded"))).alias("n_dup_lines"),
        F.length(F.regexp_replace("text", r"[^#*$%&|<>]+", "")).alias("n_symbols"), F.array_join("passed", "\n").alias("clean_text"),
        F.when(F.col("n_words") > size, F.transform(steps, lambda i: F.xxhash64(*(F.get("hashes", i + (k - 1)) for k in range(size))))).alias("windows"),
    )
    repeats = F.size(F.array_distinct("windows")) < F.size("windows")
    placed = windowed.withColumn("placed", F.when(repeats, F.sort_array(F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))))
    found = placed.withColumn("starts", F.sort_array(F.transform(F.filter("placed", _has_equal_neighbour), lambda x: x["i"])))
    covered = F.aggregate(F.transform("starts", lambda s, i: F.least(F.lit(size), F.coalesce(F.get("starts", i + 1) - s, F.lit(size)))), F.lit(0), lambda a, b: a + b)
    counted = found.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0)))
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    lost = 1 - F.length("clean_text") / F.greatest(F.length("text"), F.lit(1))
    judged = counted.withColumns({"base_failed": failed, "lost_share": lost})
    # Spark moves filters below deterministic columns and would evaluate all of this once more for each
    # mention of "kept"; a column that counts as non-deterministic keeps them above.
    kept = (F.spark_partition_id() >= 0) & ~F.col("base_failed") & (F.col("lost_share") <= MAX_LOST)
    return judged.select(
        F.col("id").alias(id_col), *(F.col(c).cast("long").alias(c) for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")),
        "base_failed", "lost_share", kept.alias("kept"), "clean_text",
    )


def keep_good(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """The columns of ``docs`` for the documents that are kept, with their cleaned texts."""
    whole = docs.select(F.struct("*").alias("row"), F.col(text_col).alias("text"))
    kept = judge_documents(whole, "row", "text").where("kept")
    return kept.select(*(F.col("clean_text").alias(c) if c == text_col else F.col("row")[c].alias(c) for c in docs.columns))
