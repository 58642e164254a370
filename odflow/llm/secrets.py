"""Secret scan that links the parts of credentials.

Strong findings (keyword assignments, access keys, long hexadecimal runs) are always reported. Weak
ones, such as a short password, a random-looking token or a user name, prove nothing alone: they are reported only if
a part that completes them stands within the same scope, a stretch of text around them.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Part:
    """One kind of finding. ``value_group`` and ``min_value`` set the least length of a group."""

    kind: str
    role: str
    pattern: str
    strong: bool = False
    value_group: int = 0
    min_value: int = 0


PARTS = (
    Part(
        "assign",
        "secret",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        strong=True,
        value_group=2,
        min_value=12,
    ),
    Part("access", "identifier", r"AKIA[A-Z0-9]{14,}", strong=True),
    Part("hex", "secret", r"[0-9a-f]{16,}", strong=True),
    Part(
        "user",
        "identifier",
        r"""(?i)\b(?:user|username|login|account|client_?id|access_?key_?id)["']?\x20*[:=]\x20*["']?[A-Za-z0-9_.@-]{3,}""",
    ),
    Part(
        "random",
        "secret",
        r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*[0-9])(?=[A-Z0-9+/_-]*[a-z])(?=[a-z0-9+/_-]*[A-Z])[A-Za-z0-9+/_-]{24,}",
    ),
    # Keyword assignments too short to be strong.
    Part(
        "short",
        "secret",
        r"""(?i)(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?[A-Za-z0-9+/_.=-]{1,11}(?![A-Za-z0-9+/_.=-])""",
    ),
    # The address of a service that asks for a login.
    Part("endpoint", "endpoint", r"""(?:ftps?|postgres(?:ql)?|mysql|mongodb|redis|amqps?|s3)://[^\s"'<>]+"""),
    Part("page", "page", r"""https?://[^\s"'<>]+"""),
    # A user and a password within an address.
    Part("login", "login", r"""[a-z][a-z0-9+]*://[^\s"'<>/:@]+:[^\s"'<>/@]+@"""),
)
STRONG = [p.kind for p in PARTS if p.strong]
MATCHES = "array<struct<kind:string,nth:int,skipped:int,length:int,valid:boolean>>"


def matches(text: Column, part: Part) -> Column:
    """The matches of one kind, left to right: the characters skipped before each and its length.

    The text between matches, from a split by the same pattern, gives the positions.
    """
    gaps = F.split(text, part.pattern, -1)
    whole = F.regexp_extract_all(text, F.lit(part.pattern), F.lit(0))
    value = F.regexp_extract_all(text, F.lit(part.pattern), F.lit(part.value_group))
    found = F.transform(
        F.arrays_zip(gaps.alias("gap"), whole.alias("whole"), value.alias("value")),
        lambda m, i: F.struct(
            F.lit(part.kind).alias("kind"),
            i.alias("nth"),
            F.char_length(m["gap"]).alias("skipped"),
            F.char_length(m["whole"]).alias("length"),
            (F.char_length(m["value"]) >= part.min_value).alias("valid"),
        ),
    )
    return F.when(text.rlike(part.pattern), found).otherwise(F.array().cast(MATCHES))


def in_scope(role: str, near: WindowSpec) -> Column:
    """Whether a part with this role stands in the window."""
    return F.coalesce(F.max(F.col("role") == role).over(near), F.lit(False))


def find_secrets(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", scope: int = 400
) -> DataFrame:
    """List the secrets of every document: the id and ``spans``, sorted by position.

    A span has ``start`` and ``end`` (characters, end exclusive), ``kind`` and ``strong``. The
    interval join of parts is a range window over each document's findings, ``scope`` characters
    to either side, so a text with many findings makes no pairs. A weak identifier needs a secret in
    its scope, a weak secret an identifier or the endpoint of a service, such an endpoint a secret, and a
    web page both; a user and password within an address are complete by themselves. Weak findings that
    overlap a strong one are that secret again and are left out. One row per input row, repeated rows too; a null text
    has no spans, and other columns are not read.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    parts = (
        docs.select(
            F.monotonically_increasing_id().alias("row"),
            F.col(id_col).alias("id"),
            F.concat(*(matches(text, p) for p in PARTS)).alias("parts"),
        )
        .select("row", "id", F.explode_outer("parts").alias("part"))
        .select("row", "id", "part.*")
        .repartition("row")
    )
    before = Window.partitionBy("row", "kind").orderBy("nth")
    placed = (
        parts.withColumn("end", F.sum(F.col("skipped") + F.col("length")).over(before))
        .withColumn("kind", F.when(F.col("valid") & F.col("length").isNotNull(), F.col("kind")))
        .withColumn("start", F.col("end") - F.col("length"))
    )
    roles = F.create_map(*(F.lit(x) for p in PARTS for x in (p.kind, p.role)))
    strong = F.col("kind").isin(STRONG)
    here = Window.partitionBy("row").orderBy("start")
    near = here.rangeBetween(-scope, scope)
    so_far = here.rangeBetween(Window.unboundedPreceding, 0)
    to_come = here.rangeBetween(0, Window.unboundedFollowing)
    linked = (
        placed.withColumn("role", roles[F.col("kind")])
        .withColumn("strong", strong)
        .withColumn("identifier", in_scope("identifier", near))
        .withColumn("secret", in_scope("secret", near))
        .withColumn("endpoint", in_scope("endpoint", near))
        .withColumn("covered_to", F.max(F.when(strong, F.col("end"))).over(so_far))
        .withColumn("next_strong", F.min(F.when(strong, F.col("start"))).over(to_come))
    )
    overlaps = (F.coalesce("covered_to", F.lit(0)) > F.col("start")) | (
        F.coalesce(F.col("next_strong") < F.col("end"), F.lit(False))
    )
    completed = (
        F.when(F.col("role") == "identifier", F.col("secret"))
        .when(F.col("role") == "secret", F.col("identifier") | F.col("endpoint"))
        .when(F.col("role") == "endpoint", F.col("secret"))
        .when(F.col("role") == "page", F.col("identifier") & F.col("secret"))
        .when(F.col("role") == "login", F.lit(True))
    )
    rank = F.array_position(F.array(*(F.lit(p.kind) for p in PARTS)), F.col("kind"))
    span = F.struct("start", rank.alias("rank"), "end", "kind", "strong")
    return (
        linked.groupBy("row", "id")
        .agg(F.array_sort(F.collect_list(F.when(F.col("strong") | (completed & ~overlaps), span))).alias("spans"))
        .select(F.col("id").alias(id_col), "spans")
    )
