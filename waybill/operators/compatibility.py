"""Whether the submitted versions of Avro record schemas can read each other's data.

A reader reads a writer if each of its fields accepts every branch of the writer's field of that
name or, where there is none, declares a default. Everything runs in built-in functions. No pairs
of versions are formed: a version is compared with its predecessor and with running totals over the
earlier ones, so the work grows only with the number of fields and symbols.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from waybill.schema import READABLE_AS
from waybill.session import checkpoint_dataframe


def check_compatibility(history: DataFrame) -> DataFrame:
    """Judge each ``definition`` against the earlier valid versions of its ``subject``.

    ``backward_ok`` says that it reads its predecessor, and ``breaking_fields`` names the fields
    that do not. ``forward_ok`` says that its predecessor reads it, and ``full_transitive_ok`` that
    both hold with every earlier version. All are null for a definition that is not ``is_valid``.
    """
    in_turn = Window.partitionBy("subject").orderBy("version")
    valid = checkpoint_dataframe(
        _with_parsed_fields(history)
        .filter(F.isnotnull("fields"))
        .withColumns(
            {
                "turn": F.row_number().over(in_turn),
                "older": F.lag("fields").over(in_turn),
            }
        )
    )
    older = F.coalesce("older", "fields")
    verdicts = valid.select(
        "schema_id",
        _find_breaking_fields(F.col("fields"), older).alias("breaking"),
        (F.size(_find_breaking_fields(older, F.col("fields"))) == 0).alias(
            "forward_ok"
        ),
    )
    clashes = (
        _find_transitive_incompatibilities(valid)
        .distinct()
        .withColumn("clashes", F.lit(True))
    )
    is_valid = F.isnotnull("breaking")
    return (
        history.join(verdicts, "schema_id", "left")
        .join(clashes, "schema_id", "left")
        .select(
            "schema_id",
            "subject",
            "version",
            is_valid.alias("is_valid"),
            (F.array_size("breaking") == 0).alias("backward_ok"),
            "forward_ok",
            F.when(is_valid, F.isnull("clashes")).alias("full_transitive_ok"),
            F.array_join("breaking", ",").alias("breaking_fields"),
        )
    )


def _get_variant_field(value: Column, name: str, kind: str = "variant") -> Column:
    return F.try_variant_get(value, f"$.{name}", kind)


def _text(value: Column) -> Column:
    """A JSON string's text, and null for any other JSON value."""
    return F.when(F.schema_of_variant(value) == "STRING", value.cast("string"))


def _parse_union_branch(declared: Column) -> Column:
    """The types that a branch ``writes`` and ``reads``; null if it is no primitive and no enum."""
    primitive = F.coalesce(_text(_get_variant_field(declared, "type")), _text(declared))
    readable = F.create_map(
        *(F.lit(part) for entry in READABLE_AS.items() for part in entry)
    )
    symbols = F.transform(
        _get_variant_field(declared, "symbols", "array<variant>"), _text
    )
    is_enum = (primitive == "enum") & F.forall(symbols, F.isnotnull)
    enum = F.when(
        is_enum, F.concat(F.lit("enum "), _text(_get_variant_field(declared, "name")))
    )
    reads = F.when(enum.isNotNull(), F.array(enum)).otherwise(readable[primitive])
    branch = F.struct(
        F.coalesce(enum, primitive).alias("writes"),
        reads.alias("reads"),
        F.when(is_enum, F.array_distinct(symbols))
        .otherwise(F.array())
        .alias("symbols"),
        _get_variant_field(declared, "default").isNotNull().alias("has_default"),
    )
    return F.when(reads.isNotNull(), branch)


def _parse_field(declared: Column) -> Column:
    single = F.array(_get_variant_field(declared, "type"))
    union = F.coalesce(_get_variant_field(declared, "type", "array<variant>"), single)
    return F.struct(
        _text(_get_variant_field(declared, "name")).alias("name"),
        _get_variant_field(declared, "default").isNotNull().alias("has_default"),
        F.transform(union, _parse_union_branch).alias("branches"),
    )


def _with_parsed_fields(history: DataFrame) -> DataFrame:
    """Replace ``definition`` by its ``fields``, or by null if it is no valid record schema.

    The parser stops after the first value. Followed by its own hash, which it cannot contain, a
    definition leaves that hash in second place only if it was exactly one value.
    """
    seal = F.sha2("definition", 256)
    items = F.try_parse_json(
        F.concat(F.lit("["), "definition", F.lit(',"'), seal, F.lit('"]'))
    )
    record = F.try_variant_get("items", "$[0]", "variant")
    is_record = (F.try_variant_get("items", "$[1]", "string") == seal) & (
        _text(_get_variant_field(record, "type")) == "record"
    )
    fields = F.when(
        is_record,
        F.transform(
            _get_variant_field(record, "fields", "array<variant>"), _parse_field
        ),
    )
    is_sound = F.forall(
        "fields", lambda field: F.forall(field["branches"], F.isnotnull)
    ) & (F.size(F.array_distinct(F.array_compact("fields.name"))) == F.size("fields"))
    # Behind a generator, the parsing is not repeated for each filter on its result.
    parsed = history.withColumn("items", items).withColumn(
        "fields", F.explode(F.array(fields))
    )
    return parsed.select(
        "schema_id",
        "subject",
        "version",
        F.when(is_sound, F.col("fields")).alias("fields"),
    )


def _find_breaking_fields(reader: Column, writer: Column) -> Column:
    """The names of the reader's fields that cannot be filled from the writer's."""

    def takes(own: Column, written: Column) -> Column:
        knows_symbols = F.size(F.array_except(written["symbols"], own["symbols"])) == 0
        reads_type = F.array_contains(own["reads"], written["writes"])
        return reads_type & (knows_symbols | own["has_default"])

    def breaks(field: Column) -> Column:
        namesake = F.get(
            F.filter(writer, lambda other: other["name"] == field["name"]), 0
        )
        accepts = F.forall(
            namesake["branches"],
            lambda written: F.exists(
                field["branches"], lambda own: takes(own, written)
            ),
        )
        return ~F.coalesce(accepts, field["has_default"])

    return F.filter(reader, breaks)["name"]


def _find_transitive_incompatibilities(valid: DataFrame) -> DataFrame:
    """The ``schema_id``s that cannot read some earlier version, or be read by it."""
    records = valid.select("schema_id", "subject", "turn", "fields")
    fields = records.select("schema_id", "subject", "turn", F.inline("fields"))
    branches = fields.select(
        "schema_id", "subject", "turn", "name", F.inline("branches")
    )

    # Two fields accept each other's branches only if they read the same types.
    reads = F.to_json(F.array_sort(F.array_distinct(F.flatten("branches.reads"))))
    namesakes = Window.partitionBy("subject", "name").orderBy("turn")
    is_retyped = F.min(reads).over(namesakes) != F.max(reads).over(namesakes)
    retyped = (
        fields.withColumn("is_retyped", is_retyped)
        .filter("is_retyped")
        .select("schema_id")
    )

    # A field without a default must be in every other version.
    fields = _explode_members(records, ["subject"], F.col("fields"), F.lit(True))
    is_required = ~F.col("member.has_default")
    required_before = F.count_if(is_required).over(
        _prior_versions_window(["subject", "member.name"])
    )
    unshared_fields = _find_missing_member_conflicts(
        fields.withColumn("was_needed", required_before > 0), ["subject"], is_required
    )

    # An enum without a default must have every symbol of the other versions.
    enum_key = ["subject", "name", "writes"]
    named = F.transform("symbols", lambda symbol: F.struct(symbol.alias("name")))
    enums = branches.filter(F.col("writes").startswith("enum "))
    symbols = _explode_members(enums, enum_key, named, ~F.col("has_default"))
    seen_before = F.count("member").over(
        _prior_versions_window([*enum_key, "member.name"])
    )
    unshared_symbols = _find_missing_member_conflicts(
        symbols.withColumn("was_needed", seen_before > 0),
        enum_key,
        F.isnotnull("member"),
    )
    return retyped.union(unshared_fields).union(unshared_symbols)


def _prior_versions_window(key: Sequence[str]) -> WindowSpec:
    return (
        Window.partitionBy(*key)
        .orderBy("turn")
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _explode_members(
    versions: DataFrame, key: Sequence[str], members: Column, is_strict: Column
) -> DataFrame:
    """One row per ``member`` of each version, and whether an earlier strict version lacks it."""
    rows = (
        versions.withColumn("is_strict", is_strict)
        .withColumn(
            "strict_before", F.count_if("is_strict").over(_prior_versions_window(key))
        )
        .select(
            "schema_id",
            *key,
            "turn",
            "is_strict",
            "strict_before",
            F.explode_outer(members).alias("member"),
        )
    )
    have_it = F.count_if("is_strict").over(
        _prior_versions_window([*key, "member.name"])
    )
    return rows.withColumn("was_lacked", have_it < F.col("strict_before"))


def _find_missing_member_conflicts(
    members: DataFrame, key: Sequence[str], is_needed: Column
) -> DataFrame:
    """The versions that need what an earlier strict one lacks, or are strict and lack in turn."""
    versions = members.groupBy("schema_id", *key, "turn", "is_strict").agg(
        F.bool_or(is_needed & F.col("was_lacked")).alias("needs_more"),
        F.count_if("was_needed").alias("provided"),
        F.count_if(is_needed & ~F.col("was_needed")).alias("newly_needed"),
    )
    needed = versions.withColumn(
        "needed", F.sum("newly_needed").over(_prior_versions_window(key))
    )
    return needed.filter("needs_more OR is_strict AND provided < needed").select(
        "schema_id"
    )
