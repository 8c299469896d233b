"""Job-board feed responses: classify, flatten and pick the snapshot per board.

Each body is parsed once with `from_json`, keeping only its 'jobs' array as
Spark VARIANT values; job fields are read with variant path functions, so a
field that changes shape between jobs (array of objects, array of strings,
bare string, ...) is handled by branching on the shape of that one small
field, never by re-parsing the document.

A response can be landed twice as identical rows.  Rather than shuffling
whole bodies to drop the copies, each copy is reduced to the few columns a
report needs first, and the copies are dropped on (response_id, position).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hirelake.functions.coerce import iso_calendar_date, lenient_long
from hirelake.functions.dates import utc_date
from hirelake.operators.sizing import broadcast_if_bounded
from hirelake.schema import POSTING_COLUMNS
from hirelake.session import state_root

OUTCOME_HTTP_ERROR = "http_error"
OUTCOME_MALFORMED = "malformed"
OUTCOME_EMPTY = "empty"
OUTCOME_JOBS = "jobs"

SHAPE_FIELDS = ["departments", "offices"]

_JSON_OBJECT_START = r"^[ \t\n\r]*\{"
# a JSON object text also ends with its closing brace (Spark's parsers stop at
# the end of the first value and would accept trailing text)
_JSON_OBJECT_END = r"\}[ \t\n\r]*$"


# ---------------------------------------------------------------------------
# variant helpers


def variant_at(v: Column, path: str) -> Column:
    """The value at `path` as a variant; SQL NULL when the path is absent."""
    return F.try_variant_get(v, path, "variant")


def variant_kind(v: Column) -> Column:
    """JSON kind of a variant value: 'absent' (SQL NULL), 'null', 'string',
    'number', 'boolean', 'object' or 'array'."""
    return _kind_from(v, F.schema_of_variant(v))


def _as_string(v: Column) -> Column:
    return F.try_variant_get(v, "$", "string")


def field_shape(job: Column, field: str) -> Column:
    """Shape of a job field: its kind, 'empty_array', or 'array_of_<first element kind>'."""
    value = variant_at(job, f"$.{field}")
    kind = variant_kind(value)
    first_kind = variant_kind(variant_at(job, f"$.{field}[0]"))
    return F.when(kind != "array", kind).when(first_kind == "absent", F.lit("empty_array")).otherwise(
        F.concat(F.lit("array_of_"), first_kind)
    )


def _is_object(v: Column) -> Column:
    return F.schema_of_variant(v).startswith("OBJECT")


# ---------------------------------------------------------------------------
# responses


def _board_bound(boards: DataFrame, board_count: int | None) -> int:
    """Upper bound on per-board results: the size of the board table (a small
    configuration table, counted when not given)."""
    return boards.count() if board_count is None else board_count


_BODY_SCHEMA = "jobs array<variant>, _corrupt_record string"


def parsed_responses(responses: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Each landed row with `outcome`, `jobs` (array<variant>, when readable) and
    `job_count`.  Copies of a response are still separate rows here.  Columns
    named in `keep` are carried through.

    The body is parsed once, keeping only its 'jobs' array.  A body the parser
    flags is read again (rarely) to tell invalid JSON, which is 'malformed',
    from a valid object whose 'jobs' is not an array, which is 'empty'.  An
    object may repeat a key; the last value counts, for which the session's
    variant setting is switched on.  Each step is its own projection so the
    parsed value is computed once.
    """
    responses.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    doc = F.from_json(F.col("body"), _BODY_SCHEMA, {"columnNameOfCorruptRecord": "_corrupt_record"})
    parsed = responses.select(
        "response_id",
        "board_id",
        "fetched_at",
        "status_code",
        "body",
        (F.col("body").rlike(_JSON_OBJECT_START) & F.col("body").rlike(_JSON_OBJECT_END)).alias("object_shaped"),
        doc.alias("doc"),
    )
    # one strict JSON value and nothing after it; the lenient parse above would take its first part
    strict = F.from_json(
        F.concat(F.lit("["), F.col("body"), F.lit("]")),
        "array<string>",
        {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"},
    )
    flagged = F.col("doc").isNull() | F.col("doc._corrupt_record").isNotNull()
    reread = parsed.select(
        "*", flagged.alias("flagged"), F.when(flagged, F.try_parse_json(F.col("body"))).alias("whole")
    )
    with_jobs = reread.select(
        "response_id",
        "board_id",
        "fetched_at",
        "status_code",
        *keep,
        (F.col("object_shaped") & (F.size(strict) == 1) & (~F.col("flagged") | F.col("whole").isNotNull())).alias("readable"),
        F.when(F.col("flagged"), F.try_variant_get("whole", "$.jobs", "array<variant>"))
        .otherwise(F.col("doc.jobs"))
        .alias("jobs"),
    )
    outcome = (
        F.when(F.col("status_code") != 200, F.lit(OUTCOME_HTTP_ERROR))
        .when(~F.coalesce(F.col("readable"), F.lit(False)), F.lit(OUTCOME_MALFORMED))
        .when(F.coalesce(F.size("jobs"), F.lit(0)) <= 0, F.lit(OUTCOME_EMPTY))
        .otherwise(F.lit(OUTCOME_JOBS))
    )
    return with_jobs.select(
        "response_id",
        "board_id",
        "fetched_at",
        "status_code",
        *keep,
        outcome.alias("outcome"),
        "jobs",
    ).select(
        "response_id",
        "board_id",
        "fetched_at",
        "status_code",
        *keep,
        "outcome",
        F.when(F.col("outcome") == OUTCOME_JOBS, F.col("jobs")).alias("jobs"),
        F.when(F.col("outcome") == OUTCOME_JOBS, F.size("jobs")).otherwise(F.lit(0)).alias("job_count"),
    )


def feed_response_audit(responses: DataFrame) -> DataFrame:
    """One row per distinct response_id: outcome ('http_error', 'malformed',
    'empty' or 'jobs') and the number of elements of 'jobs'."""
    object_jobs = F.when(
        F.col("outcome") == OUTCOME_JOBS, F.size(F.filter("jobs", lambda j: _is_object(j)))
    ).otherwise(F.lit(0))
    return (
        parsed_responses(responses)
        .select(
            "response_id",
            "board_id",
            "fetched_at",
            "status_code",
            "outcome",
            F.col("job_count").cast("int").alias("job_count"),
            object_jobs.cast("long").alias("object_jobs"),
        )
        .dropDuplicates(["response_id"])
    )


def settled_audit(responses: DataFrame) -> DataFrame:
    """The response audit, one small row per response, written to the checkpoint
    folder so that several readers parse the bodies once."""
    state_root(responses.sparkSession)
    return feed_response_audit(responses).checkpoint()


def _exploded_jobs(parsed: DataFrame) -> DataFrame:
    """One row per element of 'jobs' of readable responses.  `jobs` is NULL for
    every other outcome, so no filter is needed (a filter on the outcome would
    be pushed below the parse and run it twice)."""
    return parsed.select("response_id", "board_id", "fetched_at", F.posexplode("jobs").alias("pos", "job"))


# Parts of a job object that the posting row is built from, by JSON path.
_JOB_PARTS = {
    "id": "$.id",
    "internal_id": "$.internal_job_id",
    "url": "$.absolute_url",
    "title": "$.title",
    "updated": "$.updated_at",
    "dep": "$.departments",
    "dep0": "$.departments[0]",
    "dep0_name": "$.departments[0].name",
    "off": "$.offices",
    "off0": "$.offices[0]",
    "off0_loc": "$.offices[0].location",
    "off0_loc_name": "$.offices[0].location.name",
}


def _kind_from(v: Column, schema: Column) -> Column:
    return (
        F.when(v.isNull(), F.lit("absent"))
        .when(F.is_variant_null(v), F.lit("null"))
        .when(schema == "STRING", F.lit("string"))
        .when(schema == "BOOLEAN", F.lit("boolean"))
        .when(schema.startswith("OBJECT"), F.lit("object"))
        .when(schema.startswith("ARRAY"), F.lit("array"))
        .otherwise(F.lit("number"))
    )


def _posting_from_parts() -> list[Column]:
    """Posting columns from the `<part>` variants and `<part>_k` kinds."""

    def k(name: str) -> Column:
        return F.col(f"{name}_k")

    def text(name: str) -> Column:
        return F.when(k(name) == "string", _as_string(F.col(name))).when(k(name) == "number", F.to_json(F.col(name)))

    def element(name: str) -> Column:
        return F.when(k(name) == "string", _as_string(F.col(name))).when(k(name) == "number", F.to_json(F.col(name)))

    department = F.when(
        k("dep") == "array",
        F.when(k("dep0") == "object", text("dep0_name")).otherwise(element("dep0")),
    ).when(k("dep") == "string", _as_string(F.col("dep")))
    office_location = F.when(k("off0_loc") == "string", _as_string(F.col("off0_loc"))).when(
        k("off0_loc") == "object", text("off0_loc_name")
    )
    location = F.when(
        k("off") == "array",
        F.when(k("off0") == "object", office_location).otherwise(element("off0")),
    ).when(k("off") == "string", _as_string(F.col("off")))
    return [
        lenient_long(text("id")).alias("job_id"),
        lenient_long(text("internal_id")).alias("internal_job_id"),
        F.when(k("url") == "string", _as_string(F.col("url"))).otherwise(F.lit("")).alias("absolute_url"),
        F.when(k("title") == "string", _as_string(F.col("title"))).otherwise(F.lit("")).alias("title"),
        F.coalesce(department, F.lit("")).alias("department"),
        F.coalesce(location, F.lit("")).alias("location"),
        F.when(k("updated") == "string", iso_calendar_date(_as_string(F.col("updated")))).alias("open_date"),
    ]


def job_values(parsed: DataFrame) -> DataFrame:
    """The values of every job object of `parsed_responses` rows, with the keys
    response_id, board_id, fetched_at and pos.

    Built in stages (parts, then their shapes, then the values) so each
    sub-value is extracted and its shape computed once per job.
    """
    keys = ["response_id", "board_id", "fetched_at", "pos"]
    job = F.col("job")
    parts = (
        _exploded_jobs(parsed)
        .where(_is_object(job))
        .select(*keys, *[variant_at(job, path).alias(name) for name, path in _JOB_PARTS.items()])
    )
    schemas = parts.select(
        *keys, *_JOB_PARTS, *[F.schema_of_variant(F.col(n)).alias(f"{n}_s") for n in _JOB_PARTS]
    )
    kinds = schemas.select(
        *keys, *_JOB_PARTS, *[_kind_from(F.col(n), F.col(f"{n}_s")).alias(f"{n}_k") for n in _JOB_PARTS]
    )
    return kinds.select(*keys, *_posting_from_parts())


def extracted_jobs(responses: DataFrame) -> DataFrame:
    """The values of every job object in every readable response, keyed by
    (response_id, pos): each response once, jobs repeated inside it kept."""
    return job_values(parsed_responses(responses)).dropDuplicates(["response_id", "pos"])


def job_rows(responses: DataFrame, boards: DataFrame) -> DataFrame:
    """Posting rows of every job object in every readable response, with the board's company."""
    companies = boards.select("board_id", "company_name")
    return extracted_jobs(responses).join(companies, "board_id", "left").select(
        "response_id",
        "board_id",
        "fetched_at",
        "pos",
        "job_id",
        "internal_job_id",
        "absolute_url",
        "title",
        "department",
        "location",
        "company_name",
        "open_date",
    )


def feed_job_flatten(responses: DataFrame, boards: DataFrame) -> DataFrame:
    """Flattened posting rows of every readable response, keyed by response."""
    return job_rows(responses, boards).drop("pos")


def chosen_responses(audit: DataFrame, boards: DataFrame) -> DataFrame:
    """Per known board, its latest response with jobs (ties to the larger
    response_id), whatever order responses arrived in.  At most one row per
    job_boards row, which bounds its size."""
    latest = (
        audit.where(F.col("outcome") == OUTCOME_JOBS)
        .groupBy("board_id")
        .agg(F.max_by("response_id", F.struct("fetched_at", "response_id")).alias("chosen_response_id"))
    )
    return latest.join(boards.select("board_id", "company_name"), "board_id")


def snapshot_rows(
    responses: DataFrame, boards: DataFrame, chosen: DataFrame, board_count: int | None = None
) -> DataFrame:
    """Posting rows (close_date NULL) of the chosen responses only.

    Only chosen bodies are parsed and exploded: the raw responses are
    semi-joined to the chosen ids, which number at most one per board, so the
    id list is broadcast when the board table is within the broadcast bound
    and shuffled otherwise.
    """
    wanted = broadcast_if_bounded(
        chosen.select(F.col("chosen_response_id").alias("response_id")), _board_bound(boards, board_count)
    )
    picked = responses.join(wanted, "response_id", "left_semi")
    rows = job_rows(picked, boards)
    return rows.select(
        *[F.lit(None).cast("date").alias(c) if c == "close_date" else F.col(c) for c in POSTING_COLUMNS]
    )


def feed_snapshot(
    responses: DataFrame,
    boards: DataFrame,
    current: DataFrame,
    audit: DataFrame | None = None,
    board_count: int | None = None,
) -> tuple[DataFrame, DataFrame]:
    """The rebuilt current landing rows, and the chosen responses.

    Boards with a chosen response get that response's jobs; every other
    current row (by company) is kept unchanged, however stale.
    """
    audit = settled_audit(responses) if audit is None else audit
    bound = _board_bound(boards, board_count)
    chosen = chosen_responses(audit, boards)
    fresh = snapshot_rows(responses, boards, chosen, bound)
    replaced = broadcast_if_bounded(chosen.select("company_name").distinct(), bound)
    kept = current.select(*POSTING_COLUMNS).join(replaced, "company_name", "left_anti")
    return fresh.unionByName(kept.select(*POSTING_COLUMNS)), chosen


def feed_board_status(responses: DataFrame, boards: DataFrame, audit: DataFrame | None = None) -> DataFrame:
    """Per board: 'loaded' from its chosen response (with the jobs it carries) or
    'skipped', how many responses it has and when it was last fetched."""
    audit = settled_audit(responses) if audit is None else audit
    chosen = chosen_responses(audit, boards).select("board_id", "chosen_response_id")
    per_board = audit.groupBy("board_id").agg(
        F.count(F.lit(1)).alias("responses"), F.max("fetched_at").alias("last_fetched_at")
    )
    loaded_jobs = audit.select(F.col("response_id").alias("chosen_response_id"), F.col("object_jobs").alias("jobs_loaded"))
    return (
        boards.select("board_id", "company_name")
        .join(chosen, "board_id", "left")
        .join(per_board, "board_id", "left")
        .join(loaded_jobs, "chosen_response_id", "left")
        .select(
            "board_id",
            "company_name",
            F.when(F.col("chosen_response_id").isNotNull(), F.lit("loaded")).otherwise(F.lit("skipped")).alias("status"),
            "chosen_response_id",
            F.coalesce(F.col("jobs_loaded"), F.lit(0)).cast("long").alias("jobs_loaded"),
            F.coalesce(F.col("responses"), F.lit(0)).cast("long").alias("responses"),
            "last_fetched_at",
        )
    )


def feed_job_lifespans(jobs: DataFrame) -> DataFrame:
    """First and last fetch time of each (board, job) and in how many distinct
    responses it was listed.  Partial aggregation keeps a big board cheap."""
    return (
        jobs.where(F.col("job_id").isNotNull())
        .groupBy("board_id", "job_id")
        .agg(
            F.min("fetched_at").alias("first_seen"),
            F.max("fetched_at").alias("last_seen"),
            F.count_distinct("response_id").alias("listings"),
        )
    )


def feed_shape_profile(responses: DataFrame) -> DataFrame:
    """Per board, field ('departments', 'offices') and shape: how many job objects
    of readable responses carry that shape."""
    job = F.col("job")
    shapes = (
        _exploded_jobs(parsed_responses(responses))
        .where(_is_object(job))
        .select(
            "response_id",
            "board_id",
            "pos",
            *[field_shape(job, f).alias(f) for f in SHAPE_FIELDS],
        )
        .dropDuplicates(["response_id", "pos"])
    )
    stack = ", ".join(f"'{f}', `{f}`" for f in SHAPE_FIELDS)
    return (
        shapes.selectExpr("board_id", f"stack({len(SHAPE_FIELDS)}, {stack}) AS (field, shape)")
        .groupBy("board_id", "field", "shape")
        .agg(F.count(F.lit(1)).alias("jobs"))
    )


def feed_fetch_health(audit: DataFrame, boards: DataFrame) -> DataFrame:
    """Per board and calendar month of fetching: how many distinct responses
    landed, how many of each outcome, and the share that carried jobs — the
    figures to alert on when a board keeps failing or returns nothing."""
    per_month = audit.groupBy("board_id", F.trunc(utc_date(F.col("fetched_at")), "month").alias("month_start")).agg(
        F.count(F.lit(1)).alias("fetches"),
        F.count_if(F.col("outcome") == OUTCOME_HTTP_ERROR).alias("http_errors"),
        F.count_if(F.col("outcome") == OUTCOME_MALFORMED).alias("malformed"),
        F.count_if(F.col("outcome") == OUTCOME_EMPTY).alias("empty"),
        F.count_if(F.col("outcome") == OUTCOME_JOBS).alias("with_jobs"),
    )
    return per_month.join(boards.select("board_id", "company_name"), "board_id", "left").select(
        "board_id",
        "company_name",
        "month_start",
        "fetches",
        "http_errors",
        "malformed",
        "empty",
        "with_jobs",
        F.round(F.col("with_jobs") / F.col("fetches"), 4).alias("jobs_share"),
    )


def board_snapshot_changes(audit: DataFrame, jobs: DataFrame) -> DataFrame:
    """Listing churn between consecutive readable responses of each board.

    Responses with jobs are ordered per board by (fetched_at, response_id);
    each one after the first is compared with the one before it: how many
    distinct job ids it added, removed and kept.  The ordering window runs
    over one small row per response; job sets are compared with joins keyed
    by (response_id, job_id), so a board with many or long responses is not
    gathered into one task.
    """
    order = Window.partitionBy("board_id").orderBy("fetched_at", "response_id")
    pairs = (
        audit.where(F.col("outcome") == OUTCOME_JOBS)
        .select("board_id", "response_id", "fetched_at", F.lag("response_id").over(order).alias("previous_response_id"))
        .where(F.col("previous_response_id").isNotNull())
    )
    listed = jobs.where(F.col("job_id").isNotNull()).select("response_id", "job_id").distinct()
    current = pairs.join(listed, "response_id").select("board_id", "response_id", "previous_response_id", "job_id")
    before = pairs.join(
        listed.withColumnRenamed("response_id", "previous_response_id"), "previous_response_id"
    ).select("board_id", "response_id", "previous_response_id", "job_id")
    keys = ["board_id", "response_id", "previous_response_id", "job_id"]
    both = current.withColumn("now", F.lit(True)).join(before.withColumn("then", F.lit(True)), keys, "full")
    counts = both.groupBy("board_id", "response_id", "previous_response_id").agg(
        F.count_if(F.col("now").isNotNull() & F.col("then").isNull()).alias("jobs_added"),
        F.count_if(F.col("now").isNull() & F.col("then").isNotNull()).alias("jobs_removed"),
        F.count_if(F.col("now").isNotNull() & F.col("then").isNotNull()).alias("jobs_kept"),
    )
    # pairs whose responses list no job ids at all still get a row of zeros
    return pairs.join(counts, ["board_id", "response_id", "previous_response_id"], "left").select(
        "board_id",
        "response_id",
        "previous_response_id",
        "fetched_at",
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ("jobs_added", "jobs_removed", "jobs_kept")],
    )


# Values whose change begins a new version of a job.
VERSIONED_COLUMNS = ["internal_job_id", "absolute_url", "title", "department", "location"]


def feed_job_versions(audit: DataFrame, jobs: DataFrame) -> DataFrame:
    """Every version of each board job with its validity period.

    `audit` is the response audit and `jobs` the extracted jobs of the same
    responses.  A board's responses with jobs, by (fetched_at, response_id),
    are its snapshots.  A version is a longest run of consecutive snapshots
    that list the job with equal values; it ends with the next snapshot, by a
    change or by the job's removal.  Of a job listed twice in one response, the
    first listing counts.

    The window per board runs over one small row per response, the windows per
    job over that job's listings on one board.
    """
    by_time = Window.partitionBy("board_id").orderBy("fetched_at", "response_id")
    snapshots = audit.where(F.col("outcome") == OUTCOME_JOBS).select(
        "response_id",
        F.row_number().over(by_time).alias("place"),
        F.lead("fetched_at").over(by_time).alias("next_fetched_at"),
    )
    values = F.struct(*VERSIONED_COLUMNS)
    listings = (
        jobs.where(F.col("job_id").isNotNull())
        .groupBy("board_id", "job_id", "response_id", "fetched_at")
        .agg(F.min_by(values, "pos").alias("listed"))
        .join(snapshots, "response_id")
    )
    job = Window.partitionBy("board_id", "job_id").orderBy("place")
    same = (F.lag("place").over(job) == F.col("place") - 1) & F.lag("listed").over(job).eqNullSafe(F.col("listed"))
    started = listings.withColumn("starts", F.when(same, 0).otherwise(1))
    versions = (
        started.withColumn("version_no", F.sum("starts").over(job).cast("int"))
        .groupBy("board_id", "job_id", "version_no")
        .agg(
            F.min_by("listed", "place").alias("listed"),
            F.min("place").alias("first_place"),
            F.max("place").alias("last_place"),
            F.min("fetched_at").alias("valid_from"),
            F.max_by("next_fetched_at", "place").alias("valid_to"),
        )
    )
    following = F.lead("first_place").over(Window.partitionBy("board_id", "job_id").orderBy("version_no"))
    ended = F.when(following == F.col("last_place") + 1, "change").otherwise("removal")
    return versions.withColumn("ended_by", F.when(F.col("valid_to").isNotNull(), ended)).select(
        "board_id", "job_id", "version_no", *[f"listed.{c}" for c in VERSIONED_COLUMNS], "valid_from", "valid_to", "ended_by"
    )
