"""Data quality checks. Each returns a small DataFrame with a PASS or FAIL ``status`` per row."""

from collections.abc import Sequence
from functools import cached_property, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgelens import presets, schemas
from lodgelens.functions.columns import (
    column,
    numeric_columns,
    existing_columns,
    quoted,
    text_literal,
)
from lodgelens.functions.numbers import correlation_p_value
from lodgelens.functions.text import format_boolean, trim_whitespace
from lodgelens.operators import correlation, profiles
from lodgelens.operators.cleaning import with_numeric_response_rate
from lodgelens.operators.joins import join_lookup
from lodgelens.operators.quality.standards import RowRule, Standards, out_of_range_sql
from lodgelens.operators.ranking import top_n_per_group
from lodgelens.operators.tally import Tally
from lodgelens.sources.tables import literal_table
from lodgelens.sources.workspace import Staged, bounded, checkpoint

MAX_EXAMPLES = 10
SIGNIFICANCE_LEVEL = 0.05
EXPECTATION_MEASURES = (presets.RATING, "price", "accommodates")

_EXPECTATION_SCHEMA = {
    "check_name": "string",
    "observed_number": "double",
    "observed_text": "string",
    "status": "string",
}
_RULE_COUNTS_TYPE = """array<struct<check_name: string, checked: bigint, violations: bigint, limit_pct: double,
                               valid_min: double, valid_max: double>>"""


class QualityChecks:
    """Data quality checks for one table. Checks on missing columns are skipped, except completeness, which fails.

    Most checks derive from one of three scans: ``count_rules``, ``count_numbers`` and ``count_texts``. By default
    a check scans only the columns it needs. When running several, compute each scan once and pass in the result.
    """

    def __init__(self, listings: DataFrame, standards: Standards | None = None):
        if dict(listings.dtypes).get("host_identity_verified") == "boolean":
            listings = listings.withColumn(
                "host_identity_verified",
                format_boolean(column("host_identity_verified")),
            )
        self.table = with_numeric_response_rate(listings.drop(schemas.ROW_KEY))
        self.standards = standards or Standards()
        self.columns = self.table.columns
        self.absent_columns = [
            name for name in self.standards.null_limits_pct if name not in self.columns
        ]
        self._numeric = numeric_columns(self.table)

    def count_rules(self) -> DataFrame:
        """Return one row with an array of counts per rule type. Spark prunes any unused arrays."""
        standards = self.standards
        range_exprs = []
        for name in self._numeric_among(standards.ranges):
            is_out_of_range = out_of_range_sql(name, standards.ranges[name])
            is_not_null = f"{name} IS NOT NULL"
            rule = RowRule(
                name, [name], is_out_of_range, is_not_null, standards.invalid_limit_pct
            )
            range_exprs.append(_rule_counts_sql(rule, *standards.ranges[name]))
        null_exprs = []
        for name in self.columns:
            limit_pct = standards.null_limits_pct.get(name, 100.0)
            null_exprs.append(
                _rule_counts_sql(
                    RowRule(
                        name, [name], f"{quoted(name)} IS NULL", limit_pct=limit_pct
                    )
                )
            )
        usable_cols = set(self.columns) - (
            set(presets.NUMERIC_COLUMNS) - set(self._numeric)
        )
        rule_exprs = [
            _rule_counts_sql(rule)
            for rule in standards.rules
            if usable_cols.issuperset(rule.columns)
        ]
        array_exprs = [
            f"CAST(array({', '.join(exprs)}) AS {_RULE_COUNTS_TYPE}) AS {rule_type}"
            for rule_type, exprs in (
                ("ranges", range_exprs),
                ("nulls", null_exprs),
                ("rules", rule_exprs),
            )
        ]
        return self.table.selectExpr("count(*) AS all_rows", *array_exprs)

    def count_numbers(self, columns: Sequence[str] = presets.NUMERIC_COLUMNS) -> Tally:
        return Tally.of(self.table, self._numeric_among(columns)).summarised()

    def count_texts(
        self, columns: Sequence[str] = presets.CATEGORICAL_COLUMNS
    ) -> Staged:
        return profiles.value_counts(self.table, existing_columns(self.table, columns))

    def ranges(self, rule_counts: DataFrame | None = None) -> DataFrame:
        """Check for values outside each column's valid range."""
        return _rule_results(rule_counts or self.count_rules(), "ranges").selectExpr(
            "check_name AS column_name",
            "valid_min",
            "valid_max",
            "checked",
            "violations",
            "violation_pct",
            "status",
        )

    def value_sets(self, text_counts: Staged | None = None) -> DataFrame:
        """Check trimmed values against each column's allowed set, listing the smallest invalid ones as examples."""
        allowed_values = self.standards.allowed_values
        names = existing_columns(self.table, allowed_values)
        is_allowed = F.lit(False)
        for name, values in allowed_values.items():
            is_allowed |= F.expr(
                f"column_name = {text_literal(name)} AND {_in_list_sql('value', values)}"
            )
        counts = (
            (text_counts or self.count_texts(names))
            .gathered()
            .filter("value_text IS NOT NULL")
        )
        counts = counts.withColumn(
            "value", trim_whitespace(column("value_text"))
        ).withColumn("offends", ~is_allowed)
        totals_df = counts.groupBy("column_name").agg(
            F.expr("sum(row_count) AS filled"),
            F.expr("sum(IF(offends, row_count, 0)) AS bad"),
        )
        summary_df = literal_table(
            self.table.sparkSession, zip(names), {"column_name": "string"}
        )
        summary_df = join_lookup(
            summary_df, bounded(totals_df, len(self.columns)), ["column_name"]
        )
        return self._with_examples(summary_df, counts.filter("offends")).selectExpr(
            "column_name",
            "coalesce(filled, 0) AS checked",
            "coalesce(bad, 0) AS violations",
            f"{_pct('bad', 'filled')} AS violation_pct",
            "examples",
            _status_sql(
                f"round(violation_pct, 3) <= {self.standards.invalid_limit_pct}D"
            ),
        )

    def completeness(self, rule_counts: DataFrame | None = None) -> DataFrame:
        """Check required columns for nulls, then append ``row_count``, ``schema`` and ``missing_cells`` results."""
        counts = rule_counts or checkpoint(
            self.count_rules().select("all_rows", "nulls")
        )
        nulls_df = _rule_results(counts, "nulls").filter(
            _in_list_sql("check_name", self.standards.null_limits_pct)
        )
        nulls_df = nulls_df.selectExpr(
            "check_name", "violations AS observed", "violation_pct AS pct", "status"
        )
        missing_cols = self.absent_columns
        table_checks = [
            f"'row_count', all_rows, NULL, IF(all_rows >= {self.standards.min_rows}, 'PASS', 'FAIL')",
            f"'schema', {len(missing_cols)}L, NULL, '{'FAIL' if missing_cols else 'PASS'}'",
            f"'missing_cells', gaps, {_pct('gaps', f'all_rows * {len(self.columns)}')}, NULL",
            *(f"{text_literal(name)}, NULL, NULL, 'FAIL'" for name in missing_cols),
        ]
        totals_df = counts.selectExpr(
            "all_rows",
            "aggregate(nulls.violations, 0L, (total, n) -> total + n) AS gaps",
        )
        return nulls_df.union(
            totals_df.selectExpr(
                f"stack({len(table_checks)}, {', '.join(table_checks)})"
            )
        )

    def consistency(self, rule_counts: DataFrame | None = None) -> DataFrame:
        """Check single-column and cross-column rules, and validate the data types of numeric columns."""
        rules_df = _rule_results(rule_counts or self.count_rules(), "rules")
        rules_df = rules_df.select(
            "check_name",
            "checked",
            "violations",
            "violation_pct",
            "limit_pct",
            "status",
        )
        type_checks = [
            (f"numeric_{name}", "PASS" if name in self._numeric else "FAIL")
            for name in existing_columns(self.table, self.standards.typed_columns)
        ]
        type_checks = literal_table(
            self.table.sparkSession,
            type_checks,
            {"check_name": "string", "status": "string"},
        )
        return rules_df.unionByName(type_checks, allowMissingColumns=True)

    def duplicates(self) -> DataFrame:
        """Count duplicates after the first occurrence, treating nulls as equal. Full-row duplicates always fail."""
        key_checks = [
            (name, keys, f"round(duplicate_pct, 3) <= {limit_pct}D")
            for name, (keys, limit_pct) in self.standards.duplicate_keys.items()
            if set(keys) <= set(self.columns)
        ]
        # Batch checks whose key is a subset of the previous key, so that each batch needs only one scan.
        batches = [[("whole_row", self.columns, "duplicates = 0")]]
        for check in sorted(key_checks, key=lambda check: -len(check[1])):
            if set(check[1]) <= set(batches[-1][-1][1]):
                batches[-1].append(check)
            else:
                batches.append([check])

        def evaluate_batch(batch: list[tuple[str, Sequence[str], str]]) -> DataFrame:
            names, keys, conditions = zip(*batch, strict=True)
            counts = profiles.count_duplicates(self.table, keys)
            return counts.selectExpr(
                "all_rows", "posexplode(duplicates) AS (no, duplicates)"
            ).selectExpr(
                f"array({', '.join(map(text_literal, names))})[no] AS check_name",
                "duplicates",
                f"{_pct('duplicates', 'all_rows')} AS duplicate_pct",
                _status_sql(f"array({', '.join(conditions)})[no]"),
            )

        return reduce(DataFrame.unionByName, map(evaluate_batch, batches))

    def outliers(self, numeric_counts: Tally | None = None) -> DataFrame:
        """Detect outliers by IQR fences and by z-score, using the population standard deviation."""
        values_df = (
            numeric_counts or self.count_numbers(self.standards.outlier_columns)
        ).against_fences()
        population_sd = "sd * sqrt((value_count - 1) / value_count)"
        is_z_outlier = f"abs(value - mean) > {self.standards.outlier_deviations}D * {population_sd}"
        totals_df = values_df.groupBy(
            "column_name", "value_count", "lower_fence", "upper_fence"
        ).agg(
            F.expr("sum(IF(too_low OR too_high, n, 0)) AS iqr_outliers"),
            F.expr(f"sum(IF({is_z_outlier}, n, 0)) AS z_outliers"),
        )
        return self._with_examples(
            totals_df, values_df.filter("too_low OR too_high")
        ).selectExpr(
            "column_name",
            "value_count AS checked",
            "lower_fence",
            "upper_fence",
            "iqr_outliers",
            f"{_pct('iqr_outliers', 'value_count')} AS iqr_pct",
            "z_outliers",
            f"{_pct('z_outliers', 'value_count')} AS z_pct",
            "examples",
            _status_sql(
                f"round(greatest(iqr_pct, z_pct), 3) <= {self.standards.outlier_limit_pct}D"
            ),
        )

    def numeric_profile(self, numeric_counts: Tally | None = None) -> DataFrame:
        """Return summary statistics and distribution shape for each numeric column that is not entirely null."""
        shape_sql = """CASE WHEN skewness > 2 THEN 'heavily_right_skewed'
                        WHEN skewness > 1 THEN 'right_skewed'
                        WHEN skewness < -1 THEN 'left_skewed'
                        ELSE 'approximately_symmetric' END"""
        stats_df = (numeric_counts or self.count_numbers()).describe()
        return stats_df.drop("lower_fence", "upper_fence").withColumn(
            "shape", F.expr(shape_sql)
        )

    def categorical_profile(self, text_counts: Staged | None = None) -> DataFrame:
        """Return the most frequent values and the imbalance of each categorical column."""
        return profiles.top_values(text_counts or self.count_texts(), MAX_EXAMPLES)

    def expectations(
        self, numeric_counts: Tally | None = None, text_counts: Staged | None = None
    ) -> DataFrame:
        """Check the rating, price, capacity and room type distributions against business expectations."""
        standards = self.standards
        rating_col = presets.RATING
        numeric_counts = numeric_counts or self.count_numbers(EXPECTATION_MEASURES)
        stats_df = numeric_counts.describe()
        counts = numeric_counts.counts.filter("value IS NOT NULL")
        categories_df = (
            (text_counts or self.count_texts(["room_type"]))
            .gathered()
            .filter("value_text IS NOT NULL")
        )

        def in_range_sql(bounds: Sequence[float]) -> str:
            return f"NOT ({out_of_range_sql('observed_number', bounds)})"

        good_pct = f"100D * sum(IF(value >= {standards.good_rating}D, n, 0)) / sum(n)"
        meets_min_good_pct = (
            f"round(observed_number, 3) >= {standards.min_good_rating_pct}D"
        )
        int_mode = "min_by(value - value % 1, struct(-n, value))"
        text_mode = "min_by(value_text, struct(-row_count, value_text))"
        is_expected_room_type = _in_list_sql(
            "observed_text", standards.modal_room_types
        )
        checks = [
            (
                "median_rating",
                rating_col,
                stats_df,
                "max(median)",
                "NULL",
                in_range_sql(standards.median_rating),
            ),
            (
                "good_rating_pct",
                rating_col,
                counts,
                good_pct,
                "NULL",
                meets_min_good_pct,
            ),
            (
                "median_price",
                "price",
                stats_df,
                "max(median)",
                "NULL",
                in_range_sql(standards.median_price),
            ),
            (
                "modal_accommodates",
                "accommodates",
                counts,
                int_mode,
                "NULL",
                in_range_sql(standards.modal_accommodates),
            ),
            (
                "modal_room_type",
                "room_type",
                categories_df,
                "NULL",
                text_mode,
                is_expected_room_type,
            ),
        ]
        results = [
            source_df.filter(f"column_name = '{column_name}'")
            .selectExpr(
                f"double({number_sql}) AS observed_number",
                f"string({text_sql}) AS observed_text",
            )
            .selectExpr(f"'{name}' AS check_name", "*", _status_sql(pass_condition))
            for name, column_name, source_df, number_sql, text_sql, pass_condition in checks
            if column_name in self.columns
        ]
        return reduce(
            DataFrame.unionByName,
            results,
            literal_table(self.table.sparkSession, [], _EXPECTATION_SCHEMA),
        )

    def relationships(self, with_ranks: bool = True) -> DataFrame:
        """Check expected correlations and correlate each column with the rating, on rows with no numeric nulls.

        Only Pearson's r determines the status. ``with_ranks`` adds Spearman's, which is far more expensive.
        """
        complete_df = self._complete_rows
        expected_pairs = [
            pair
            for pair in self.standards.expected_correlations
            if set(pair) <= set(complete_df.columns)
        ]
        feature_cols = [name for name in complete_df.columns if name != presets.RATING]
        target_pairs = [
            (name, presets.RATING)
            for name in feature_cols
            if presets.RATING in complete_df.columns
        ]
        pairs = list(dict.fromkeys([*expected_pairs, *target_pairs]))

        symmetric_sql = (
            "stack(2, column_a, column_b, column_b, column_a) AS (column_a, column_b)"
        )
        pearson_df = (
            self.correlation_matrix()
            .selectExpr(symmetric_sql, "n", "r")
            .filter(f"n > 0 AND {_in_pairs_sql(pairs)}")
        )
        result_df = _with_significance(pearson_df, "pearson")
        if with_ranks:
            spearman_df = correlation.spearman(complete_df, pairs, complete=True).drop(
                "n"
            )
            result_df = join_lookup(
                result_df, bounded(spearman_df, len(pairs)), ["column_a", "column_b"]
            )
            result_df = _with_significance(result_df, "spearman")
        is_expected = _in_pairs_sql(expected_pairs)
        return result_df.selectExpr(
            f"IF({is_expected}, 'expected', 'target') AS pair_kind",
            "*",
            """CASE WHEN abs(pearson_r) > 0.6D THEN 'strong'
                    WHEN abs(pearson_r) > 0.3D THEN 'moderate'
                    WHEN pearson_r IS NOT NULL THEN 'weak' END AS strength""",
            f"pearson_p < {SIGNIFICANCE_LEVEL}D AS significant",
            f"CASE WHEN {is_expected} THEN IF(pearson_r > 0, 'PASS', 'FAIL') END AS status",
        )

    def correlation_matrix(self) -> DataFrame:
        """Return Pearson's r for all pairs of numeric columns, on the same rows as ``relationships``."""
        return self._matrix

    def _numeric_among(self, names: Sequence[str]) -> list[str]:
        return [name for name in names if name in self._numeric]

    @cached_property
    def _complete_rows(self) -> DataFrame:
        return checkpoint(
            self.table.select(self._numeric_among(presets.NUMERIC_COLUMNS)).dropna()
        )

    @cached_property
    def _matrix(self) -> DataFrame:
        return checkpoint(correlation.correlation_matrix(self._complete_rows))

    def _with_examples(
        self, summary_df: DataFrame, violations_df: DataFrame
    ) -> DataFrame:
        """Add ``examples``: each column's smallest distinct violating values, in ascending order."""
        distinct_df = violations_df.select("column_name", "value").distinct()
        smallest_df = top_n_per_group(
            distinct_df, ["column_name"], ["value"], MAX_EXAMPLES, "place"
        )
        examples_df = smallest_df.groupBy("column_name").agg(
            F.expr("sort_array(collect_list(value)) AS examples")
        )
        joined_df = join_lookup(
            summary_df, bounded(examples_df, len(self.columns)), ["column_name"]
        )
        return joined_df.withColumn("examples", F.expr("coalesce(examples, array())"))


def _status_sql(pass_condition: str) -> str:
    return f"IF({pass_condition}, 'PASS', 'FAIL') AS status"


def _pct(numerator: str, denominator: str) -> str:
    return f"coalesce(try_divide(100D * {numerator}, {denominator}), 0)"


def _in_list_sql(expr: str, values: Sequence[str]) -> str:
    return f"{expr} IN ({', '.join(map(text_literal, values))})" if values else "false"


def _in_pairs_sql(pairs: Sequence[tuple[str, str]]) -> str:
    return _in_list_sql(
        "concat(column_a, '/', column_b)", ["/".join(pair) for pair in pairs]
    )


def _rule_counts_sql(
    rule: RowRule, valid_min: float | str = "NULL", valid_max: float | str = "NULL"
) -> str:
    """Build the SQL struct of aggregates for one rule, as an element of ``_RULE_COUNTS_TYPE``."""
    return f"""struct({text_literal(rule.name)}, count_if({rule.checked_when}),
                      count_if(({rule.checked_when}) AND ({rule.broken_when})),
                      {rule.limit_pct}D, double({valid_min}), double({valid_max}))"""


def _rule_results(rule_counts: DataFrame, rule_type: str) -> DataFrame:
    """Return one row per rule of the given type, with its violation percentage and status."""
    rules_df = rule_counts.selectExpr(f"inline({rule_type})")
    rules_df = rules_df.selectExpr(
        "*", f"{_pct('violations', 'checked')} AS violation_pct"
    )
    return rules_df.selectExpr("*", _status_sql("round(violation_pct, 3) <= limit_pct"))


def _with_significance(correlations: DataFrame, method: str) -> DataFrame:
    """Replace ``r`` with ``<method>_r`` and its p-value ``<method>_p``. Both are null when ``n`` is below 3."""
    p_value = F.round(correlation_p_value(column("r"), column("n")), 6)
    return correlations.withColumns(
        {f"{method}_r": F.expr("IF(n > 2, r, NULL)"), f"{method}_p": p_value}
    ).drop("r")
