"""Incrementally scan every file version for credentials, scanning each distinct content once per rule.

Each distinct content is a *blob*, identified by its SHA-256. A ledger records the rule versions applied to each blob
and their findings. A run scans only the (blob, rule version) pairs missing from the ledger, then joins all findings
back to every path containing the blob. The ledger stores offsets, never secrets. Only Spark SQL built-ins are used.
"""

import hashlib
from codecs import BOM_UTF32_BE
from collections.abc import Sequence
from dataclasses import astuple, dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from papertone.functions.columns import evaluate_once, null_to_empty
from papertone.llm.frames import salted_join
from papertone.operators.membership import prefilter_by_keys
from papertone.storage import files
from papertone.storage.scratch import staged

FINDING_SCHEMA = (
    "struct<rule_version: string, start: long, secret_start: long, end: long>"
)
LEDGER_SCHEMA = (
    f"blob binary, rule_versions array<string>, findings array<{FINDING_SCHEMA}>"
)
REDACTED = "[REDACTED]"


@dataclass(frozen=True)
class SecretRule:
    """A rule that detects one kind of secret using the leftmost non-overlapping matches of a Java regex.

    `group` is the capture group containing the secret and must end where the match ends. Secrets shorter than
    `min_length` are dropped. `marker` is a substring of every match, used to skip the regex on blobs without it.
    """

    kind: str
    pattern: str
    marker: str = ""
    group: int = 0
    min_length: int = 1

    @property
    def version(self) -> str:
        """An identifier that changes whenever the rule changes."""
        return f"{self.kind}-{hashlib.sha256(repr(astuple(self)).encode()).hexdigest()[:10]}"


BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Z0-9+/_.=-]+)""",
        "",
        2,
        8,
    ),
    SecretRule("access", "AKIA[A-Z0-9]{12,}", "AKIA"),
    SecretRule("hex", "[0-9a-f]{32,}"),
)

# Published key and token formats. Backtracking is bounded in every pattern.
FORMAT_RULES = (
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----(?:\s++[A-Za-z-]{1,20}: [^\n]{1,80}){0,4}+"
        r"[A-Za-z0-9+/=\s\\]++-----END [A-Z ]{0,20}PRIVATE KEY-----",
        "PRIVATE KEY",
    ),
    SecretRule("github", r"\b(?:gh[pousr]_[A-Za-z0-9]{36,}|github_pat_\w{22,})", "_"),
    SecretRule("slack", r"\bxox[abprs]-[A-Za-z0-9-]{10,}", "xox"),
    SecretRule("stripe", r"\b[rs]k_live_[A-Za-z0-9]{16,}", "k_live_"),
    SecretRule("google", r"\bAIza[\w-]{35}", "AIza"),
    SecretRule("jwt", r"(?<![\w-])eyJ[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}", ".eyJ"),
    SecretRule("bearer", r"\bBearer +([\w.~+/-]+=*)", "Bearer ", 1, 20),
    SecretRule(
        "url_password", r"://[^\s:/@]{1,256}+:([^\s/@\[]{1,256}+)(?=@)", "://", 1, 4
    ),
)

RULES = BASE_RULES + FORMAT_RULES


def _content_hash(text: Column | str) -> Column:
    return F.unhex(F.sha2(null_to_empty(text), 256))


def read_ledger(spark: SparkSession, path: str) -> DataFrame:
    """Read the ledger, which has one row per blob and run. The result is empty before the first run."""
    return spark.read.schema(LEDGER_SCHEMA).parquet(*[path] * files.exists(spark, path))


def _match_rule(rule: SecretRule, rule_index: int) -> Column:
    """Return the lengths of each match, its secret and the preceding gap, if the rule is pending for the blob."""
    text = F.col("text")

    def get_lengths(parts: Column) -> Column:
        return F.transform(parts, lambda part: F.length(part))

    def get_match_lengths(group: int) -> Column:
        return get_lengths(F.regexp_extract_all(text, F.lit(rule.pattern), group))

    zipped = F.arrays_zip(
        get_lengths(F.split(text, rule.pattern, -1)),
        get_match_lengths(0),
        get_match_lengths(rule.group),
    )
    should_extract = (
        F.array_contains("due", rule_index)
        & text.contains(rule.marker)
        & text.rlike(rule.pattern)
    )
    return F.when(
        should_extract,
        zipped.cast("array<struct<gap: long, size: long, secret: long>>"),
    )


def _scan_blobs(blobs: DataFrame, rules: Sequence[SecretRule]) -> DataFrame:
    """Apply pending rules to `(blob, due, text)` rows and return `(blob, findings)` for blobs with findings.

    Spark's regex functions do not return each match's offset, so offsets are running sums of gap and match lengths.
    """
    matches_by_rule = F.array(
        *(_match_rule(rule, rule_index) for rule_index, rule in enumerate(rules))
    )
    matched = blobs.select(
        "blob", F.posexplode(matches_by_rule).alias("rule", "matches")
    ).where(F.col("matches").isNotNull())
    deduplicated = matched.repartition("blob").dropDuplicates(["blob", "rule"])
    exploded = deduplicated.select("blob", "rule", F.posexplode("matches")).select(
        "blob", "rule", "pos", "col.*"
    )
    end = F.sum(F.col("gap") + F.col("size")).over(
        Window.partitionBy("blob", "rule").orderBy("pos")
    )
    valid = exploded.withColumn("end", end).where(
        F.col("secret") >= F.get(F.lit([r.min_length for r in rules]), "rule")
    )
    version = F.get(F.lit([rule.version for rule in rules]), "rule")
    finding = F.struct(
        version, F.col("end") - F.col("size"), F.col("end") - F.col("secret"), "end"
    ).cast(FINDING_SCHEMA)
    return valid.groupBy("blob").agg(F.collect_list(finding).alias("findings"))


def _update_ledger(
    versions: DataFrame, blobs: DataFrame, ledger_path: str, rules: Sequence[SecretRule]
) -> None:
    """Scan one row per blob with the rules not yet recorded for it, and append the results to the ledger.

    Each ledger row is self-contained, so the next run picks up whatever an interrupted run did not write.
    """
    active_versions = F.lit([rule.version for rule in rules])
    rule_indices = F.transform(
        "rule_versions",
        lambda version: (F.array_position(active_versions, version) - 1).cast("int"),
    )
    seen = (
        read_ledger(versions.sparkSession, ledger_path)
        .groupBy("blob")
        .agg(F.collect_list(rule_indices).alias("seen"))
    )
    pending_rules = F.array_except(
        F.lit(list(range(len(rules)))), F.flatten(F.coalesce("seen", F.array()))
    )
    pending = staged(
        blobs.join(seen, "blob", "left")
        .select("blob", "holder", pending_rules.alias("due"))
        .where("size(due) > 0")
    )
    if not (n_pending := pending.count()):
        return
    texts = versions.select("blob", F.xxhash64("path").alias("holder"), "text")
    # When most blobs are already scanned, filter out their texts before the join to reduce the shuffle.
    if 2 * n_pending < blobs.count():
        join_key_hash = F.xxhash64("blob", "holder").alias("address")
        texts = prefilter_by_keys(
            texts.select("*", join_key_hash), pending.select(join_key_hash)
        )
    scanned = pending.join(
        _scan_blobs(texts.join(pending, ["blob", "holder"]), rules), "blob", "left"
    )
    rule_versions = F.transform(
        "due", lambda rule_index: F.get(active_versions, rule_index)
    ).alias("rule_versions")
    scanned.select("blob", rule_versions, "findings").write.mode("append").parquet(
        ledger_path
    )


def _get_blob_findings(
    versions: DataFrame,
    blob_paths: DataFrame,
    ledger_path: str,
    rules: Sequence[SecretRule],
) -> DataFrame:
    """Update the ledger and return `(blob, n_rows, findings)` for blobs with findings under the given rules."""
    if not rules or len({rule.kind for rule in rules}) < len(rules):
        raise ValueError("there must be rules, and each of another kind")
    min_path_hash = F.min(F.xxhash64("path")).alias("holder")
    blobs = staged(
        blob_paths.groupBy("blob").agg(min_path_hash, F.count("*").alias("n_rows"))
    )
    _update_ledger(versions, blobs, ledger_path, rules)
    recorded = read_ledger(versions.sparkSession, ledger_path).select(
        "blob", F.inline("findings")
    )
    rank = F.array_position(
        F.lit([rule.version for rule in rules]), F.col("rule_version")
    ).cast("int")
    current = recorded.withColumn("rank", rank).where(F.col("rank") > 0)
    kinds = F.lit([rule.kind for rule in rules])
    findings = F.transform(
        F.array_sort(F.collect_set(F.struct("start", "rank", "secret_start", "end"))),
        lambda finding: finding.withField(
            "kind", F.element_at(kinds, finding["rank"])
        ).dropFields("rank"),
    )
    return staged(
        current.groupBy("blob")
        .agg(findings.alias("findings"))
        .join(blobs.drop("holder"), "blob")
    )


def scan_secrets(
    versions: DataFrame,
    ledger_path: str,
    path_cols: Sequence[str] = ("doc_id",),
    text_col: str = "text",
    rules: Sequence[SecretRule] = RULES,
) -> DataFrame:
    """Scan for secrets, update the ledger, and return each row's `path_cols`, hex `blob` hash and `findings`.

    `path_cols` identify the source of a text, such as repository, path and commit. A finding is `(start,
    secret_start, end, kind)`, with zero-based code point offsets and an exclusive end. Findings are sorted by start,
    then by rule order. Findings from rules that have since been changed or removed are excluded.

    Null text is treated as empty. Null path values and duplicate rows are preserved. Other columns are ignored,
    an output column overwrites a path column of the same name, and empty input produces empty output.
    """
    hashed = versions.select(
        F.struct(*path_cols), _content_hash(text_col), null_to_empty(text_col)
    ).toDF("path", "blob", "text")
    blob_paths = staged(hashed.drop("text"))
    joined = salted_join(
        blob_paths,
        _get_blob_findings(hashed, blob_paths, ledger_path, rules),
        "blob",
        "path",
        "left",
    )
    result = F.col("path").withField("blob", F.lower(F.hex("blob")))
    return joined.select(
        result.withField("findings", F.coalesce("findings", F.array())).alias("row")
    ).select("row.*")


def redact_text(text: Column, findings: Column, replacement: str = REDACTED) -> Column:
    """Replace each secret, or each group of overlapping secrets, with a single `replacement`.

    With starts and ends sorted independently, text is kept wherever an end is at or before the next start. Slicing
    uses UTF-32 for constant-time indexing, so the running time is linear regardless of the number of secrets.
    """
    starts = F.array_append(
        F.sort_array(findings["secret_start"]), F.octet_length(text).cast("long")
    )
    ends = F.array_prepend(F.sort_array(findings["end"]), F.lit(0).cast("long"))

    def extract_clean_parts(utf32_bytes: Column) -> Column:
        def extract_gap(end: Column, start: Column) -> Column:
            part = F.substr(
                utf32_bytes, (4 * end + 1).cast("int"), (4 * (start - end)).cast("int")
            )
            # Decoding strips one leading byte order mark, so prepend one to preserve any in the text itself.
            return F.when(
                end <= start, F.decode(F.concat(F.lit(BOM_UTF32_BE), part), "UTF-32")
            )

        return F.zip_with(ends, starts, extract_gap)

    parts = F.flatten(
        F.transform(F.array(F.encode(text, "UTF-32")), extract_clean_parts)
    )
    return F.when(F.size(findings) > 0, F.array_join(parts, replacement)).otherwise(
        text
    )


def redact_secrets(
    docs: DataFrame,
    ledger_path: str,
    path_cols: Sequence[str] = ("doc_id",),
    rules: Sequence[SecretRule] = RULES,
) -> DataFrame:
    """Replace the secrets that `scan_secrets` finds in `text` with `REDACTED`, preserving all rows and columns."""
    hashed = docs.select(
        F.struct("*"), F.struct(*path_cols), evaluate_once(_content_hash("text"))
    ).toDF("row", "path", "blob")
    texts = hashed.select("path", "blob", null_to_empty("row.text").alias("text"))
    joined = salted_join(
        hashed,
        _get_blob_findings(texts, texts, ledger_path, rules),
        "blob",
        "path",
        "left",
    )
    redacted = F.col("row").withField(
        "text", redact_text(F.col("row.text"), F.col("findings"))
    )
    return joined.select(redacted.alias("row")).select("row.*")
