"""Small test corpora. All text is synthetic: random syllables rather than a real language."""

import random

import pyarrow as pa
from pyspark.sql.functions import length, lit

SYLLABLES = {
    "north": "ka ki ko ta ti to na ni no sa si so kka tti".split(),
    "south": "bré glo flu dré vol mur zé bel gru ló pé".split(),
    "east": "жа ло ми ра ве ду шо пи ны".split(),
}
# Column names the operators use internally, added to test inputs to expose name collisions.
CONFLICTING_COLUMNS = (
    "score rejected language spans kept bucket piece size start text_hash digest copies class_id"
    " n_links row place key words item rate copy n_tokens label candidate path feature domain"
).split()
FIELDS = {
    "doc_id": pa.int64(),
    "text": pa.string(),
    "lang": pa.string(),
    "source": pa.string(),
}


def words(seed, num_words, lang="north"):
    rng = random.Random(seed)
    return [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(num_words)
    ]


def generate_text(seed, num_words, lang="north"):
    return " ".join(words(seed, num_words, lang))


def replace_random_words(text, seed, num_edits):
    """Return the text with ``num_edits`` randomly chosen words replaced."""
    rng, tokens = random.Random(seed), text.split(" ")
    for position in rng.sample(range(len(tokens)), num_edits):
        tokens[position] = rng.choice(["oh", "ah", "eh"])
    return " ".join(tokens)


def table(spark, rows, fields):
    records = [dict(zip(fields, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, pa.schema(fields)))


def create_corpus(spark, rows):
    """Create a DataFrame from (id, text[, lang[, source]]) tuples and add conflicting columns."""
    docs_df = table(spark, rows, FIELDS).withColumn(
        "n_chars", length("text").cast("long")
    )
    return docs_df.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, lit("clutter")))


def sort_rows(rows):
    return sorted(map(tuple, rows), key=repr)


def true_runs(flags):
    """Return the half-open (start, end) range of each run of consecutive true flags."""
    boundaries = [
        i for i, (a, b) in enumerate(zip([False, *flags], [*flags, False])) if a != b
    ]
    return list(zip(boundaries[::2], boundaries[1::2]))
