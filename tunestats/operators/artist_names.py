"""One artist under several ids or spellings, found by the names that arrive.

Names are compared by their form: case folded, accents composed, white space
trimmed and each run of it made one space.  Accents and punctuation count.
"""

from __future__ import annotations

import re
import unicodedata
from fractions import Fraction

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunestats.operators.components import connected_components
from tunestats.sources.tables import new_run_dir, stage

#: What Unicode calls white space, as a set of a regular expression.
WHITE_SPACE = "[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]+"

#: Forms up to this length are compared where they meet; of longer ones, so many characters are.
SHORT = 32


def name_form(name: Column) -> Column:
    """The form by which names are compared; NULL for NULL and for white space alone."""
    white_space = WHITE_SPACE

    def formed(names: pd.Series) -> pd.Series:
        def form(name: str) -> str | None:
            # Decomposed first, so that composed and decomposed accents fold alike.
            folded = unicodedata.normalize("NFC", unicodedata.normalize("NFD", name).casefold())
            return re.sub(white_space, " ", folded).strip(" ") or None

        return pd.Series([form(name) if isinstance(name, str) else None for name in names], dtype=object)

    return F.pandas_udf(formed, "string")(name)


def unify_artists(flat: DataFrame) -> DataFrame:
    """Each artist id with the id that stands for all ids of the same artist.

    Ids belong together if they arrive with names of one form, directly or through
    other ids.  The one with the most listens stands for them, ties going to the
    first in order.  An id without a name keeps its own.
    """
    names = flat.where("artist_msid IS NOT NULL").groupBy("artist_msid", "artist_name").agg(F.count("*").alias("n"))
    run = new_run_dir(flat.sparkSession, "unified-artists")
    names = stage(names.withColumn("form", name_form(F.col("artist_name"))).drop("artist_name"), f"{run}/names")
    formed = names.where("form IS NOT NULL").select("artist_msid", "form").distinct()
    first = formed.groupBy("form").agg(F.min("artist_msid").alias("first"))
    groups = connected_components(formed.join(first, "form").select("artist_msid", "first"))
    ids = (
        names.groupBy("artist_msid")
        .agg(F.sum("n").alias("listens"))
        .join(groups.withColumnRenamed("node", "artist_msid"), "artist_msid", "left")
        .withColumn("component", F.coalesce("component", "artist_msid"))
    )
    chosen = ids.groupBy("component").agg(F.min(F.struct(-F.col("listens"), "artist_msid")).alias("most"))
    return ids.join(chosen, "component").select(
        "artist_msid", F.col("most.artist_msid").alias("unified_artist_msid"), "listens"
    )


def similar_artist_names(flat: DataFrame, max_share: float = 0.2) -> DataFrame:
    """Pairs of different forms that few edits turn into each other.

    ``max_share`` (from 0 to under 1) times the length of the longer form is the most
    edits allowed.  Ids play no part, and forms of any length are compared.

    The longer form is cut into one piece more than it may have edits, so one piece
    at least stands unchanged in the other form, about as far from both of its ends.
    Only forms that share such a piece are compared.  The pieces of a form grow
    with its length, not with its square.

    Many forms share a piece and little else, so a pair is kept only if it passes a
    comparison made while joining.  Take the last piece with at least as many edits
    before it as pieces: it is unchanged, the edits before it are exactly as many as
    the pieces, and the next few pieces, however many, hold no more edits than pieces.
    """
    share = Fraction(str(max_share))
    if not 0 <= share < 1:
        raise ValueError(f"max_share has to be from 0 to under 1, not {max_share}")

    def edits(length: str) -> str:
        return f"({length} * {share.numerator}L DIV {share.denominator}L)"

    def scale(length: str) -> str:
        """Pieces are found by areas of 2^scale characters, more than the edits allowed."""
        return f"length(bin({edits(length)}))"

    counts = flat.where("artist_name IS NOT NULL").groupBy("artist_name").agg(F.count("*").alias("n"))
    forms = (
        counts.select(name_form(F.col("artist_name")).alias("form"), "n")
        .groupBy("form")
        .agg(F.sum("n").alias("listens"))
        .where("form IS NOT NULL")
        .select(F.monotonically_increasing_id().alias("id"), "form", "listens", F.length("form").cast("long").alias("size"))
    )
    # Stored, so that the numbers hold.
    forms = stage(forms, f"{new_run_dir(flat.sparkSession, 'similar-names')}/forms")
    # Few bytes, but much to compare: left to their size, they would all be in one task.
    tasks = int(flat.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    spread = forms.repartition(tasks)

    cut = f"({edits('size')} + 1)"
    pieces = (
        spread.where(f"{edits('size')} > 0")
        .selectExpr(
            "id", "size", "form", f"{edits('size')} AS edits", f"{scale('size')} AS scale",
            # As many of the pieces that follow as surely fit into SHORT characters.
            f"""inline(transform(sequence(0L, {edits('size')}), i -> struct(
                i AS place, i * size DIV {cut} AS at, (i + 1) * size DIV {cut} AS end,
                least({edits('size')} - i, {SHORT} DIV (size DIV {cut} + 1)) AS following)))""",
        )
        .selectExpr(
            "id", "size", "edits", "place", "at",
            "xxhash64(scale, shiftright(at, scale), substring(form, int(at) + 1, int(end - at))) AS key",
            f"""if(size <= {SHORT}, form,
                substring(form, int(end) + 1, int((place + 1 + following) * size DIV (edits + 1) - end))) AS text""",
            # Both texts end after as many characters, which can cost as many edits again.
            f"int(if(size <= {SHORT}, edits, 2 * following)) AS most",
        )
    )

    # The sizes that longer forms can have, and so those of their pieces.
    longest = f"(size * {share.denominator}L DIV {share.denominator - share.numerator}L)"
    longer = f"filter(sequence(size, {longest}), s -> {edits('s')} > 0)"
    parts = (
        spread.selectExpr(
            "id", "size", "form", f"{edits(longest)} AS reach",
            f"""explode(array_distinct(flatten(transform({longer}, s -> array(
                struct({scale('s')} AS scale, int(s DIV ({edits('s')} + 1)) AS width),
                struct({scale('s')} AS scale, int((s + {edits('s')}) DIV ({edits('s')} + 1)) AS width)))))) AS cut""",
        )
        .where("cut.width <= size")
        .selectExpr(
            "id", "size", "reach", "cut.scale AS scale",
            "cut.width AS width", "form", "explode(sequence(0L, size - cut.width)) AS at",
        )
        .selectExpr(
            "id", "size", "at", "scale", "substring(form, int(at) + 1, width) AS piece",
            f"if(size <= {SHORT}, form, substring(form, int(at) + width + 1, {SHORT})) AS text",
            f"if(size <= {SHORT}, int(at) + width, 0) AS skipped",
            # A piece can stand further on in the longer form by all edits, further back by half of them.
            "explode(sequence(shiftright(greatest(at - reach DIV 2, 0L), scale), shiftright(at + reach, scale))) AS area",
        )
        .selectExpr("id", "size", "at", "text", "skipped", "xxhash64(scale, area, piece) AS key")
    )
    near = (
        # Shuffled, as the pieces are many times the size of the forms that the planner sees.
        pieces.alias("a")
        .join(parts.hint("merge").alias("b"), "key")
        .where("a.size > b.size OR (a.size = b.size AND a.id > b.id)")
        .where("abs(a.at - b.at) <= a.place")
        .where("abs((a.size - a.at) - (b.size - b.at)) <= a.edits - a.place")
        .where(
            f"""levenshtein(a.text, if(a.size <= {SHORT}, b.text,
                substring(b.text, b.skipped + 1, length(a.text))), a.most) >= 0"""
        )
        .selectExpr("a.id AS longer", "b.id AS shorter", "a.edits AS most")
        .repartition(tasks, "longer", "shorter")
        .distinct()
    )
    a = forms.selectExpr("id AS longer", "form AS a", "listens AS a_listens")
    b = forms.selectExpr("id AS shorter", "form AS b", "listens AS b_listens")
    compared = near.join(a, "longer").join(b, "shorter").withColumn("edits", F.expr("levenshtein(a, b, int(most))"))
    return compared.where("edits >= 0").selectExpr(
        "least(a, b) AS artist_name",
        "greatest(a, b) AS other_artist_name",
        "bigint(edits) AS edits",
        "if(a < b, a_listens, b_listens) AS listens",
        "if(a < b, b_listens, a_listens) AS other_listens",
    )
