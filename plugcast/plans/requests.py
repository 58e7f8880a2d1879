"""Jobs that process a queue of forecast requests as one batch."""

import logging
from functools import reduce

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plugcast import schemas
from plugcast.cluster import materialize
from plugcast.functions.days import hour_start, year_end
from plugcast.functions.hours import DAY_HOURS
from plugcast.model.fitting import build_model_days
from plugcast.model.scoring import build_horizon_days, score
from plugcast.model.tuning import DEFAULT_TRIALS, best_by_budget, random_search
from plugcast.operators.inventory import get_inventory_members
from plugcast.operators.published import select_result_columns, format_run_date
from plugcast.operators.requests import (
    request_history,
    get_requested_chargers,
    run_date,
    target,
    validate_requests,
    get_unservable_requests,
)
from plugcast.operators.series import aggregate_daily_demand
from plugcast.schemas import SERIES_KEY, SERIES_DAY_KEY
from plugcast.sources.folders import Folder
from plugcast.sources.results import ResultTables
from plugcast.sources.tables import AppendTable

log = logging.getLogger(__name__)

# Requests for the same series whose histories end on the same day share one hyperparameter search.
_HISTORY_KEY = [*SERIES_KEY, "last_day"]

# More failed requests than this in one run suggest a cluster problem rather than bad requests.
_MAX_FAILURES = 16


def load_histories(
    requests: DataFrame, inventory: DataFrame, usage: DataFrame, report_path: str
) -> DataFrame:
    """Load each request's raw usage. Write requests with an invalid month or unknown series to ``report_path``."""
    Folder(requests.sparkSession, report_path).write_new(
        get_unservable_requests(requests, inventory)
    )
    log.info("requests with a bad month or an unknown series are in %s", report_path)
    # Materializing the chargers gives Spark their size, so a small queue does not shuffle all usage.
    return request_history(
        materialize(get_requested_chargers(requests, inventory), "request-chargers"),
        usage,
    )


class RequestQueue:
    """Processes each request exactly once, even if the queue is resubmitted.

    ``answers`` holds the forecasts and ``refused`` the rejected requests with their reason. A request
    in either is finished. Forecasts are stored first and then appended to their target tables.

    Trial budgets are never truncated. A budget above ``trial_limit`` would block the queue, so its
    request is rejected as ``too_many_trials``. A request that makes the search fail is isolated and
    rejected as ``search_failed``. If no search succeeds at all, the job fails and rejects nothing.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        results: ResultTables,
        seed: int = 0,
        trial_limit: int = 100_000,
    ):
        self.folder = Folder(spark, path)
        self.results = results
        self.seed = seed
        self.trial_limit = trial_limit
        answer_schema = f"request_id bigint, target string, {schemas.RESULTS_SCHEMA}"
        self.answers = AppendTable(spark, f"{path}/answers", answer_schema)
        self.refused = AppendTable(
            spark, f"{path}/refused", f"{schemas.REQUESTS_SCHEMA}, reason string"
        )

    def run(
        self,
        requests: DataFrame,
        inventory: DataFrame,
        usage: DataFrame,
        calendar: DataFrame,
    ) -> DataFrame:
        """Process the pending requests and return all forecasts produced so far."""
        finished_ids = (
            self.answers.read()
            .select("request_id")
            .union(self.refused.read().select("request_id"))
        )
        requests = requests.join(finished_ids.distinct(), "request_id", "left_anti")
        self.deliver()
        if not requests.isEmpty():
            self._answer(requests, inventory, usage, calendar)
            self.deliver()
        log.info(
            "all requests are finished; the refused ones are in %s",
            self.refused.folder.path,
        )
        return self.answers.read()

    def deliver(self) -> None:
        """Idempotently append the latest load to its target tables. Earlier loads are already delivered."""
        for load_id in self.answers.load_ids()[-1:]:
            self.results.distribute(self.answers.read(load_id), load_id)

    def _answer(
        self,
        requests: DataFrame,
        inventory: DataFrame,
        usage: DataFrame,
        calendar: DataFrame,
    ) -> None:
        members = get_inventory_members(inventory).join(
            requests.select(*SERIES_KEY).distinct(), SERIES_KEY, "left_semi"
        )
        daily = aggregate_daily_demand(usage, materialize(members, "request-chargers"))
        daily = materialize(daily.select(*SERIES_DAY_KEY, "y"), "request-history")
        status = F.expr(
            f"if(status = 'ok' AND n_trials > {self.trial_limit}, 'too_many_trials', status)"
        )
        validated = validate_requests(requests, inventory, daily).withColumn(
            "status", status
        )
        validated = materialize(validated, "checked-requests")
        accepted = validated.filter("status = 'ok'").select(
            "request_id",
            *_HISTORY_KEY,
            F.coalesce("n_trials", F.lit(DEFAULT_TRIALS)).alias("n_trials"),
            run_date().alias("run_date"),
            target().alias("target"),
        )
        models, failed_ids = self._search_isolated(accepted, daily, calendar)

        reason = (
            F.when(F.col("status") != "ok", F.col("status"))
            .when(F.col("request_id").isin(failed_ids), "search_failed")
            .when(F.isnull("rmse"), "fit_failed")
        )
        outcomes = validated.join(
            models.select("request_id", "rmse"), "request_id", "left"
        )
        rejected = outcomes.withColumn("reason", reason).filter("reason IS NOT NULL")
        self.refused.append(rejected, self._next_load(self.refused))

        # Date formatting is slow, so do it before each request is exploded into hourly rows.
        models = models.withColumn("reg_dt", format_run_date(F.col("run_date")))
        days = build_horizon_days(
            models, calendar, year_end("run_date"), keys=["request_id"]
        )
        forecasts = select_result_columns(score(days), "request_id", "target")
        self.answers.append(forecasts, self._next_load(self.answers))

    def _search_isolated(
        self, accepted: DataFrame, daily: DataFrame, calendar: DataFrame
    ) -> tuple[DataFrame, list[int]]:
        """Return the tuned models and the ids of failed requests, isolated by bisecting failed batches."""
        pending = [accepted]
        model_dfs = []
        failed_ids = []
        while pending:
            batch = pending.pop()
            try:
                model_dfs.append(
                    materialize(self._search(batch, daily, calendar), "request-models")
                )
            except (PySparkException, Py4JJavaError) as error:
                min_id, max_id = batch.agg(
                    F.min("request_id"), F.max("request_id")
                ).first()
                if min_id != max_id:
                    in_lower_half = F.col("request_id") <= (min_id + max_id) // 2
                    pending += [
                        batch.filter(~in_lower_half),
                        batch.filter(in_lower_half),
                    ]
                elif len(failed_ids) == _MAX_FAILURES or not (model_dfs or pending):
                    raise
                else:
                    log.warning(
                        "request %s is refused because its search failed: %s",
                        min_id,
                        error,
                    )
                    failed_ids.append(min_id)
        return reduce(DataFrame.union, model_dfs), failed_ids

    def _search(
        self, accepted: DataFrame, daily: DataFrame, calendar: DataFrame
    ) -> DataFrame:
        """Return each request's best model. Each history is tuned once, with its largest requested budget."""
        histories = (
            accepted.groupBy(*_HISTORY_KEY)
            .agg(F.max("n_trials").alias("budget"))
            .withColumn("cutoff", hour_start("last_day", F.lit(DAY_HOURS - 1)))
        )
        days = build_model_days(daily, calendar)
        budget = F.col("budget")
        trials = random_search(
            days,
            histories,
            budget,
            self.seed,
            split_by=["last_day"],
            ends_on="last_day",
            leaders_only=True,
        )
        return accepted.join(best_by_budget(trials, _HISTORY_KEY), _HISTORY_KEY).filter(
            "trial_id < n_trials AND (max_trials IS NULL OR n_trials <= max_trials)"
        )

    def _next_load(self, table: AppendTable) -> str:
        return f"queue-{self.folder.identity()}-{len(table.loads())}"
