"""Versioned store of official results: one score per pupil row and dataset type, and one model per cohort.

Training, trials, publishing, promotion and withdrawal all commit numbered releases, which feed evaluation and the
client tables. Releases are atomic, and every earlier version remains readable. Trial scores are also stored here,
under their own dataset types, until they are promoted.

Each key tracks two high-water marks: the latest score version it has ever held and the latest promoted into it.
Stale or replayed scores therefore cannot restore replaced or withdrawn values, and every release is idempotent.
"""

from collections import defaultdict
from collections.abc import Callable, Collection
from threading import RLock

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DoubleType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from cohortcast.functions.sql import aliased_exprs, string_array_literal
from cohortcast.operators.joins import join_on, lookup_join, filter_to_groups
from cohortcast.schemas import (
    LABEL,
    OFFICIAL_SCORES,
    PROBABILITY,
    PROMOTIONS,
    SCORE_KEY,
    SCORE_SET_KEY,
    SUBJECT_COHORT_KEY,
    TABLE_SCHEMAS,
)
from cohortcast.sources.batches import Batch
from cohortcast.sources.change_logs import ChangeLog
from cohortcast.sources.commits import TransactionalFolder

# Values of the origin column: the operation that produced a change.
PUBLISHED = "published"
PROMOTED = "promoted"
TRAINED = "trained"
WITHDRAWN = "withdrawn"
RESTORED = "restored"

_LOG_SCHEMA = StructType(
    [*TABLE_SCHEMAS["risk_scores"], StructField("threshold", DoubleType())]
)
_VERSION_SCHEMA = StructType([_LOG_SCHEMA["scored_at"], _LOG_SCHEMA["score_id"]])
_SCORE_SCHEMA = StructType(
    [
        *_VERSION_SCHEMA,
        _LOG_SCHEMA[LABEL],
        _LOG_SCHEMA[PROBABILITY],
        _LOG_SCHEMA["threshold"],
    ]
)
_MODEL_SCHEMA = StructType(
    [
        field
        for field in TABLE_SCHEMAS["stored_models"]
        if field.name not in SUBJECT_COHORT_KEY
    ]
)

_NEW_VERSION_SQL = "if(new IS NULL, NULL, struct(new.scored_at, new.score_id))"

# The tolerance keeps floating-point noise from a refit with a different summation order from counting as a change.
_IS_UNCHANGED = f"""abs(new.{PROBABILITY} - old.{PROBABILITY}) < 1e-9
    AND new.threshold <=> old.threshold AND new.{LABEL} <=> old.{LABEL}"""

# Serialize commits across an application's threads to avoid rebuilding a large release after a conflict.
_LOCKS = defaultdict(RLock)

# Builds the changes for a release, given the previous release number.
Revision = Callable[[int], DataFrame]


def _build_schema(
    keys: Collection[str], value_schema: StructType, **extra_fields: DataType
) -> StructType:
    fields = {"old": value_schema, "new": value_schema, **extra_fields}
    return StructType(
        [
            *(_LOG_SCHEMA[key] for key in keys),
            *(StructField(*field) for field in fields.items()),
        ]
    )


class OfficialResults:
    """Versioned scores and models. Input and output scores use the risk_scores schema plus a ``threshold`` column."""

    def __init__(self, spark: SparkSession, path: str):
        self.releases = TransactionalFolder(spark, path)
        scores_schema = _build_schema(
            SCORE_KEY,
            _SCORE_SCHEMA,
            origin=StringType(),
            newest=_VERSION_SCHEMA,
            promoted=_VERSION_SCHEMA,
        )
        models_schema = _build_schema(
            SUBJECT_COHORT_KEY, _MODEL_SCHEMA, released_at=TimestampType()
        )
        self._scores = ChangeLog(self.releases, "scores", scores_schema, SCORE_KEY)
        self._models = ChangeLog(
            self.releases, "models", models_schema, SUBJECT_COHORT_KEY
        )

    @property
    def release_no(self) -> int:
        """The latest release number, or 0 if there are no releases."""
        latest = self.releases.newest()
        return latest.number if latest else 0

    def scores(self, as_of: int | None = None) -> DataFrame:
        """Return the current scores, or the scores as of the given release."""
        return (
            self.standing_changes(as_of)
            .select(*SCORE_KEY, "new.*")
            .select(*_LOG_SCHEMA.names)
        )

    def standing_changes(self, as_of: int | None = None) -> DataFrame:
        """Return each active score as ``new``, with its ``origin``, ``release_no`` and previous value as ``old``."""
        return (
            self._scores.entries(as_of)
            .filter("new IS NOT NULL")
            .drop("newest", "promoted")
        )

    def changes(
        self, after: int = 0, up_to: int | None = None, *, net: bool = False
    ) -> DataFrame:
        """Return the score change feed between two releases: key, ``old``, ``new``, ``change_kind`` and ``origin``.

        There is one row per ``release_no`` and key or, with ``net``, one per key that differs between the endpoints.
        """
        changes = (
            self._scores.net_changes(after, up_to)
            if net
            else self._scores.changes(after, up_to)
        )
        change_kind_sql = "CASE WHEN old IS NULL THEN 'insert' WHEN new IS NULL THEN 'delete' ELSE 'update' END"
        return changes.select(
            "release_no",
            *SCORE_KEY,
            *aliased_exprs(change_kind=change_kind_sql),
            "old",
            "new",
            "origin",
        )

    def over_logged_scores(self, logged_scores: DataFrame) -> DataFrame:
        """Return the released scores, falling back to ``logged_scores`` for score sets that no release covers."""
        if not (as_of := self.release_no):
            return logged_scores
        dataset_types = F.expr(f"explode({string_array_literal(OFFICIAL_SCORES)})")
        model_score_sets = self._models.entries(as_of).select(
            *SUBJECT_COHORT_KEY, dataset_types
        )
        covered_score_sets = (
            self._scores.entries(as_of)
            .select(*SCORE_SET_KEY)
            .union(model_score_sets)
            .distinct()
        )
        return lookup_join(
            logged_scores, covered_score_sets, SCORE_SET_KEY, "left_anti"
        ).unionByName(self.scores(as_of))

    def over_stored_models(self, stored_models: DataFrame) -> DataFrame:
        """Return the released models, falling back to ``stored_models`` for cohorts with none released or withdrawn."""
        if not self._models.exists():
            return stored_models
        entries = self._models.entries()
        released_models = entries.filter("new IS NOT NULL").select(
            *SUBJECT_COHORT_KEY, "new.*"
        )
        return lookup_join(
            stored_models,
            entries.select(*SUBJECT_COHORT_KEY),
            SUBJECT_COHORT_KEY,
            "left_anti",
        ).unionByName(released_models)

    def publish(self, name: str, logged_scores: DataFrame) -> int:
        """Upsert each key's latest score if it is newer than both the key's high-water mark and its cohort's model.

        Returns the release number, as do the other write methods. A release is committed even if nothing changed.
        """

        def build_changes(as_of: int) -> DataFrame:
            scores = logged_scores
            if self._models.exists(as_of):
                release_times = self._models.entries(as_of).select(
                    *SUBJECT_COHORT_KEY, "released_at"
                )
                is_stale = F.col("type_dataset").isin(*OFFICIAL_SCORES) & F.expr(
                    "scored_at <= released_at"
                )
                scores = lookup_join(
                    logged_scores, release_times, SUBJECT_COHORT_KEY
                ).filter(~is_stale.eqNullSafe(True))
            return _mark_changed(
                self._meet(scores, as_of).filter(_is_newer_than("newest")), PUBLISHED
            )

        return self._release(name, build_changes)

    def promote(self, name: str, staged_scores: DataFrame) -> int:
        """Promote each key's latest trial score to official, even if it is older than the current official score.

        A score is promoted at most once. For a withdrawn key, it must be newer than the withdrawn score.
        """

        def build_changes(as_of: int) -> DataFrame:
            candidates = self._meet(
                staged_scores.replace(PROMOTIONS, subset=["type_dataset"]), as_of
            )
            eligible_scores = candidates.filter(
                f"{_is_newer_than('promoted')} AND (old IS NOT NULL OR {_is_newer_than('newest')})"
            )
            return _mark_changed(eligible_scores, PROMOTED, is_promotion=True)

        return self._release(name, build_changes)

    def withdraw(
        self, name: str, filter_scores: Callable[[DataFrame], DataFrame]
    ) -> int:
        """Withdraw the official scores selected by ``filter_scores``, which filters a DataFrame with their keys."""

        def build_changes(as_of: int) -> DataFrame:
            existing_scores = _to_previous_state(self._scores.entries(as_of)).filter(
                "old IS NOT NULL"
            )
            selected_scores = filter_scores(
                existing_scores.filter(F.col("type_dataset").isin(*OFFICIAL_SCORES))
            )
            return _mark_changed(
                selected_scores.withColumn("new", F.lit(None).cast(_SCORE_SCHEMA)),
                WITHDRAWN,
            )

        return self._release(name, build_changes)

    def replace_cohorts(
        self, name: str, cohorts: DataFrame, scores: DataFrame, models: DataFrame
    ) -> int:
        """Overwrite the official scores and models of ``cohorts``, deleting any that are absent from the input.

        Scores and models that match the current values are left unchanged.
        """
        build_changes = self._replacing(cohorts, scores, OFFICIAL_SCORES)
        return self._release(name, build_changes, self._remodelling(cohorts, models))

    def stage(self, name: str, cohorts: DataFrame, staged_scores: DataFrame) -> int:
        """Overwrite the trial scores of ``cohorts``, leaving official scores and models unchanged."""
        return self._release(name, self._replacing(cohorts, staged_scores, PROMOTIONS))

    def accept_trial(
        self, name: str, cohorts: DataFrame, staged_scores: DataFrame, models: DataFrame
    ) -> int:
        """Release the trial's models for ``cohorts`` and upsert its new or changed scores, keeping all other scores."""

        def build_changes(as_of: int) -> DataFrame:
            candidates = self._meet(
                staged_scores.replace(PROMOTIONS, subset=["type_dataset"]),
                as_of,
                cohorts,
            )
            return _mark_changed(
                candidates.filter(f"new IS NOT NULL AND ({_IS_UNCHANGED}) IS NOT TRUE"),
                TRAINED,
                is_promotion=True,
            )

        return self._release(name, build_changes, self._remodelling(cohorts, models))

    def roll_back(self, name: str, release_no: int, cohort_filter: Column) -> int:
        """Revert the score and model changes of release ``release_no`` for cohorts matching ``cohort_filter``.

        Scores that have changed since are skipped, as are entire cohorts whose model has changed, unless those
        later releases were rolled back first. High-water marks are not reset.
        """

        def build_reversal(log: ChangeLog, as_of: int) -> DataFrame:
            superseded_cohorts = self._models.net_changes(release_no, as_of).select(
                *SUBJECT_COHORT_KEY
            )
            return lookup_join(
                log.reversal(release_no, as_of).filter(cohort_filter),
                superseded_cohorts,
                SUBJECT_COHORT_KEY,
                "left_anti",
            )

        def build_score_changes(as_of: int) -> DataFrame:
            reverted_scores = build_reversal(self._scores, as_of).filter(
                f"release_no = {release_no} OR origin = '{RESTORED}'"
            )
            return reverted_scores.withColumn("origin", F.lit(RESTORED))

        def build_model_changes(as_of: int) -> DataFrame:
            return build_reversal(self._models, as_of).withColumn(
                "released_at", F.now()
            )

        return self._release(
            name,
            build_score_changes,
            build_model_changes if self._models.exists(release_no) else None,
        )

    def _replacing(
        self, cohorts: DataFrame, scores: DataFrame, dataset_types: Collection[str]
    ) -> Revision:
        def build_changes(as_of: int) -> DataFrame:
            candidates = self._meet(scores, as_of, cohorts).filter(
                F.col("type_dataset").isin(*dataset_types)
            )
            return _mark_changed(
                candidates.filter(
                    f"coalesce(old, new) IS NOT NULL AND ({_IS_UNCHANGED}) IS NOT TRUE"
                ),
                TRAINED,
            )

        return build_changes

    def _remodelling(self, cohorts: DataFrame, models: DataFrame) -> Revision:
        def build_changes(as_of: int) -> DataFrame:
            incoming_models = models.select(
                *SUBJECT_COHORT_KEY, F.struct(*_MODEL_SCHEMA.names).alias("new")
            )
            existing_models = _to_previous_state(self._models.entries(as_of))
            candidates = join_on(
                join_on(cohorts, incoming_models, SUBJECT_COHORT_KEY, "left"),
                existing_models,
                SUBJECT_COHORT_KEY,
                "left",
            )
            is_unchanged = " AND ".join(
                f"new.{field} <=> old.{field}"
                for field in ("intercept", "decision_threshold", "terms")
            )
            return candidates.filter(
                f"released_at IS NULL OR NOT ({is_unchanged})"
            ).withColumn("released_at", F.now())

        return build_changes

    def _meet(
        self, scores: DataFrame, as_of: int, cohorts: DataFrame | None = None
    ) -> DataFrame:
        """Pair each key's existing state with its latest ``new`` score. ``cohorts`` defaults to those in ``scores``."""
        existing_scores = _to_previous_state(self._scores.entries(as_of))
        if as_of:
            existing_scores = filter_to_groups(
                existing_scores,
                (
                    scores.select(*SUBJECT_COHORT_KEY).distinct()
                    if cohorts is None
                    else cohorts
                ),
            )
        incoming_scores = scores.select(
            *SCORE_KEY, F.struct(*_SCORE_SCHEMA.names).alias("new")
        )
        combined_scores = incoming_scores.unionByName(
            existing_scores, allowMissingColumns=True
        )
        return combined_scores.groupBy(*SCORE_KEY).agg(
            *(F.max(name).alias(name) for name in ("old", "new", "newest", "promoted"))
        )

    def _release(
        self,
        name: str,
        build_score_changes: Revision,
        build_model_changes: Revision | None = None,
    ) -> int:
        def write(_: Batch | None, release: Batch) -> None:
            self._scores.write(release, build_score_changes(release.number - 1))
            self._models.write(
                release,
                (
                    build_model_changes(release.number - 1)
                    if build_model_changes
                    else None
                ),
            )

        with _LOCKS[self.releases.path]:
            return self.releases.commit(name, write).number


def _to_previous_state(entries: DataFrame) -> DataFrame:
    """Move each entry's ``new`` value to ``old``, as the baseline for the next change."""
    return entries.drop("old").withColumnRenamed("new", "old")


def _is_newer_than(version_column: str) -> str:
    return f"(new IS NOT NULL AND ({version_column} IS NULL OR {_NEW_VERSION_SQL} > {version_column}))"


def _mark_changed(
    changes: DataFrame, origin: str, is_promotion: bool = False
) -> DataFrame:
    version_columns = ("newest", "promoted") if is_promotion else ("newest",)
    high_water_marks = {
        column: F.expr(f"greatest({column}, {_NEW_VERSION_SQL})")
        for column in version_columns
    }
    return changes.withColumns({"origin": F.lit(origin), **high_water_marks})
