"""Tests for jobs with no exact SQL equivalent, validated against brute-force results or holdout data."""

from itertools import product

import numpy as np
import pandas as pd
import pytest

from mirante.functions.sql import number
from mirante.plans.employment import (
    forecasts,
    models,
    peers,
    sample,
    seasons,
    specialisation,
    wages,
)
from mirante.plans.employment.sql import (
    CUMULATIVE_JOB_BALANCE,
    DATED_WAGES,
    HIRINGS,
    MOVEMENTS,
)
from mirante.plans.providers.categories import provider_category_model
from mirante.plans.revenue.analyses import revenue_town_activity_estimate
from mirante.plans.revenue.sql import CURRENT_TOWN_REVENUE, REVENUE_RESEND_REPLACE
from mirante.plans.wellbeing.models import wellbeing_composite_index, wellbeing_gap_fill
from tests.builders import movements, providers, to_row_multiset
from tests.compare import assert_matches_sql, run_query


def to_pandas(df) -> pd.DataFrame:
    return df.toArrow().to_pandas()


def query_ground_truth(data_dir: str, query: str) -> pd.DataFrame:
    return run_query(data_dir, query).to_pandas()


def rmse(predicted, actual) -> float:
    return float(np.sqrt(np.mean((np.asarray(predicted) - np.asarray(actual)) ** 2)))


@pytest.fixture(params=["data_dir", "awkward_dir"])
def any_dir(request) -> str:
    return request.getfixturevalue(request.param)


def build_indicator_matrix(data_dir: str) -> pd.DataFrame:
    query = f"SELECT area_id, ano, variavel, avg({number('valor')}) AS value FROM wellbeing_indicators GROUP BY ALL"
    return query_ground_truth(data_dir, query).pivot(
        index=["area_id", "ano"], columns="variavel", values="value"
    )


def test_approx_quantiles_are_observed_wages_within_rank_tolerance(spark, any_dir):
    query = f"SELECT uf, ano, list_sort(list(wage::DOUBLE)) AS wages FROM {DATED_WAGES} WHERE uf IS NOT NULL"
    exact = run_query(
        any_dir, f"{query} GROUP BY GROUPING SETS ((uf, ano), (ano))"
    ).to_pylist()
    estimates = {
        (row.uf, row.ano): row
        for row in wages.approx_wage_quantiles(spark, any_dir).collect()
    }
    assert len(estimates) == len(exact)
    for group in exact:
        row, sorted_wages = estimates[group["uf"], group["ano"]], np.array(
            group["wages"]
        )
        assert row.hirings == len(sorted_wages)
        for quantile, wage in zip((0.1, 0.5, 0.9, 0.99), row[3:]):
            ranks = np.flatnonzero(sorted_wages == wage) + 1
            assert abs(ranks - quantile * row.hirings).min() <= 0.01 * row.hirings + 1


def test_approx_distinct_counts_are_within_tolerance(spark, any_dir):
    query = f"""SELECT uf, municipio, count(*) AS movements, count(DISTINCT (activity, cbo2002ocupacao)) AS kinds
                 FROM {MOVEMENTS} WHERE tipo <> 'EXC'
                  AND COLUMNS(['uf', 'municipio', 'cbo2002ocupacao', 'activity']) IS NOT NULL
                 GROUP BY ROLLUP (uf, municipio)"""
    exact = {
        (row["uf"], row["municipio"]): row
        for row in run_query(any_dir, query).to_pylist()
    }
    estimates = specialisation.approx_distinct_job_kinds(spark, any_dir).collect()
    assert len(estimates) == len(exact)
    for row in estimates:
        assert row.level == (
            "country"
            if row.uf is None
            else "state" if row.municipio is None else "town"
        )
        assert row.movements == exact[row.uf, row.municipio]["movements"]
        assert row.kinds == pytest.approx(
            exact[row.uf, row.municipio]["kinds"], rel=0.05, abs=2
        )


def test_approx_distinct_counts_ignore_duplicates_and_row_order(spark, tables):
    distinct_rows = [{"cbo2002ocupacao": code} for code in range(6000)]
    baseline_df, duplicated_df = (
        specialisation.approx_distinct_job_kinds(
            spark, tables(job_movements=movements(*rows))
        )
        for rows in (distinct_rows, distinct_rows[::-1] * 2)
    )
    assert to_row_multiset(baseline_df, "level", "kinds") == to_row_multiset(
        duplicated_df, "level", "kinds"
    )


def test_stratified_sample_has_expected_size_per_stratum(spark, any_dir):
    sample_df = sample.stratified_movement_sample(spark, any_dir).dropDuplicates(
        ["source_file", "line_no"]
    )
    query = f"""SELECT uf, tipo, count(*) AS stratum_rows, count(*) / ceil(count(*) / 50) AS weight,
                       ceil(count(*) / 50)::BIGINT AS count FROM {MOVEMENTS} GROUP BY uf, tipo"""
    assert_matches_sql(
        sample_df.groupBy("uf", "tipo", "stratum_rows", "weight").count(),
        query,
        any_dir,
    )


def test_town_premiums_satisfy_ridge_optimality_conditions(spark, any_dir):
    query = f"SELECT municipio, cbo2002ocupacao AS job, ln(wage) AS y FROM {HIRINGS} WHERE wage > 0"
    wages_pdf = query_ground_truth(any_dir, query).dropna()
    result_pdf = (
        to_pandas(wages.wage_place_premium(spark, any_dir))
        .set_index("municipio")
        .sort_index()
    )
    town_effects = np.log(result_pdf.wage_factor)

    adjusted_y = (
        wages_pdf.y - wages_pdf.y.mean() - wages_pdf.municipio.map(town_effects)
    )
    residuals = adjusted_y - adjusted_y.groupby(wages_pdf.job).transform(
        lambda values: values.sum() / (len(values) + 1)
    )
    np.testing.assert_allclose(
        residuals.groupby(wages_pdf.municipio).sum(), town_effects, atol=1e-6
    )
    assert result_pdf.hirings.tolist() == wages_pdf.groupby("municipio").size().tolist()


def test_estimated_revenue_matches_marginals_by_row_and_column_scaling(spark, any_dir):
    result_pdf = to_pandas(revenue_town_activity_estimate(spark, any_dir))
    revenue, weight = (
        result_pdf.pivot(index="codibge", columns="divisao", values=name)
        for name in ("revenue", "weight")
    )

    def get_marginal_totals(key_col, amount_col, table):
        query = f"SELECT {key_col} AS key, sum({amount_col})::DOUBLE AS target FROM {table} GROUP BY 1"
        return query_ground_truth(
            any_dir, f"FROM ({query}) WHERE key IS NOT NULL AND target > 0 ORDER BY key"
        ).target

    town_totals = get_marginal_totals("codibge", "valor", CURRENT_TOWN_REVENUE)
    division_totals = get_marginal_totals(
        "subclasse[:2]", "valor_total", f"({REVENUE_RESEND_REPLACE})"
    )
    np.testing.assert_allclose(revenue.sum(axis=1), town_totals, rtol=1e-8)
    np.testing.assert_allclose(
        revenue.sum(axis=0),
        division_totals * town_totals.sum() / division_totals.sum(),
        rtol=1e-8,
    )
    factors = (revenue / weight).to_numpy()
    np.testing.assert_allclose(
        factors, np.outer(factors[:, 0], factors[0]) / factors[0, 0]
    )
    counts_pdf = query_ground_truth(
        any_dir,
        f"SELECT codibge, activity[:2] AS divisao, count(*) AS n FROM {MOVEMENTS} GROUP BY ALL",
    )
    assert (
        result_pdf.weight == 1 + result_pdf.merge(counts_pdf, how="left").n.fillna(0)
    ).all()


def test_wage_model_outperforms_median_baseline(spark, data_dir):
    scored_pdf = to_pandas(models.hiring_wage_model(spark, data_dir))
    assert len(scored_pdf) == len(
        query_ground_truth(data_dir, f"FROM {HIRINGS} WHERE ano > 2023")
    )
    assert (np.isfinite(scored_pdf.predicted) & (scored_pdf.predicted > 0)).all()

    median = query_ground_truth(
        data_dir,
        f"SELECT median(wage::DOUBLE) AS wage FROM {DATED_WAGES} WHERE ano <= 2023",
    ).wage[0]
    eval_pdf = scored_pdf.dropna()
    model_error, baseline_error = (
        np.log(eval_pdf.salario.astype(float) / pred).abs().mean()
        for pred in (eval_pdf.predicted, median)
    )
    assert model_error < 0.7 * baseline_error


def test_resignation_model_exceeds_auc_threshold(spark, data_dir):
    scored_pdf = to_pandas(models.resignation_model(spark, data_dir))
    assert scored_pdf.probability.between(0, 1).all()
    positives = scored_pdf.resigned.sum()
    auc = (
        scored_pdf.probability.rank()[scored_pdf.resigned].mean() - (positives + 1) / 2
    ) / (len(scored_pdf) - positives)
    assert auc > 0.67


def test_future_outcomes_do_not_leak_into_predictions(spark, tables):
    train_rows = [
        {
            "competenciamov": 202301 + n % 12,
            "tipomovimentacao": kind,
            "sexo": 1 + n % 3,
            "salario": str(1000 + 50 * n),
        }
        for n, kind in enumerate([10, 10, 40, 31, 10] * 8)
    ]

    def get_predictions(wage, separation_type, num_hirings):
        unseen_row = {
            "municipio": None,
            "cbo2002ocupacao": -5,
            "sexo": 7,
            "idade": "x",
            "salario": wage,
        }
        input_dir = tables(
            job_movements=movements(
                *train_rows,
                unseen_row,
                {"tipomovimentacao": separation_type},
                *[{}] * num_hirings,
            )
        )
        return [
            models.hiring_wage_model(spark, input_dir)
            .orderBy("line_no")
            .first()
            .predicted,
            models.resignation_model(spark, input_dir).first().probability,
            *sorted(
                row.forecast
                for row in forecasts.hiring_forecast(spark, input_dir).collect()
            ),
        ]

    assert get_predictions("10", 31, 0) == pytest.approx(
        get_predictions("99999", 40, 5)
    )


def test_forecast_outperforms_seasonal_naive_baseline(spark, data_dir):
    result_df = forecasts.hiring_forecast(spark, data_dir)
    query = f"""
        SELECT municipio, month AS competenciamov, count(*) FILTER (h.competenciamov = month) AS actual,
               count(*) FILTER (h.competenciamov = month - 100) AS year_before
        FROM (SELECT *, unnest(range(202401, 202407))::INT AS month FROM {HIRINGS} WHERE municipio IS NOT NULL) h
        GROUP BY municipio, month HAVING min(ano) <= 2023"""
    assert_matches_sql(result_df.drop("forecast"), query, data_dir)
    result_pdf = to_pandas(result_df)
    assert (np.isfinite(result_pdf.forecast) & (result_pdf.forecast >= 0)).all()
    assert rmse(result_pdf.forecast, result_pdf.actual) < 0.85 * rmse(
        result_pdf.year_before, result_pdf.actual
    )


def test_category_model_exceeds_holdout_accuracy_threshold(spark, data_dir):
    scored_pdf = to_pandas(provider_category_model(spark, data_dir))
    assert set(scored_pdf.predicted) <= set(
        scored_pdf.member_name[~scored_pdf.held_out]
    )
    assert (scored_pdf.predicted == scored_pdf.member_name)[
        scored_pdf.held_out
    ].mean() > 0.7


def test_category_model_never_predicts_holdout_only_category(spark, tables):
    names = [
        "Pousada Sol",
        "POUSADA LUA",
        "Cantina Sol",
        "123",
        "cantína nova",
        "Pousada Mar",
    ]
    labels = ["A.xlsx", "A.xlsx", "B.xlsx", "B.xlsx", "C.xlsx", "A.xlsx"]
    rows = providers(
        *(
            {"nome_fantasia": name, "member_name": label}
            for name, label in zip(names, labels)
        )
    )
    result_df = provider_category_model(spark, tables(provider_rows=rows))
    predictions = {row.certificado: row.predicted for row in result_df.collect()}
    assert predictions == {
        1: "A.xlsx",
        2: "A.xlsx",
        3: "B.xlsx",
        5: "B.xlsx",
        6: "A.xlsx",
    }


def test_category_model_handles_high_cardinality_and_unseen_names(spark, tables):
    words = ["".join(letters) for letters in product("abcdefghij", repeat=3)][:600]
    rows = [
        {"certificado": 5 * n + 1, "nome_fantasia": f"Casa {w}", "member_name": w}
        for n, w in enumerate(words)
    ]
    rows += [{"certificado": 2, "nome_fantasia": "abc", "member_name": "abc"}]
    input_dir = tables(
        provider_rows=providers(*rows, {"certificado": 5, "nome_fantasia": "Nova"})
    )
    predictions = {
        row.certificado: row.predicted
        for row in provider_category_model(spark, input_dir).collect()
    }
    assert predictions == {
        2: "abc",
        5: "abc",
        **{5 * n + 1: word for n, word in enumerate(words)},
    }


def test_towns_are_assigned_to_nearest_centroid(spark, data_dir):
    query = f"SELECT municipio, setor FROM {HIRINGS} JOIN activity_subclasses a ON a.subclasse = activity"
    hirings_pdf = query_ground_truth(data_dir, query)
    counts = pd.crosstab(hirings_pdf.municipio, hirings_pdf.setor)
    counts = counts[counts.sum(axis=1) >= 10]
    shares = counts.div(counts.sum(axis=1), axis=0).to_numpy()
    result_pdf = to_pandas(peers.municipality_segments(spark, data_dir)).sort_values(
        "municipio"
    )

    assert result_pdf.hirings.tolist() == counts.sum(axis=1).tolist()
    centroids = np.array(
        [shares[result_pdf.segment == segment].mean(axis=0) for segment in range(4)]
    )
    distances = np.linalg.norm(shares[:, None] - centroids, axis=2)
    np.testing.assert_allclose(
        result_pdf.distance,
        distances[np.arange(len(result_pdf)), result_pdf.segment],
        atol=1e-9,
    )
    assert (result_pdf.distance <= distances.min(axis=1) + 0.01).all()
    assert (result_pdf.distance**2).sum() < 0.6 * (
        (shares - shares.mean(axis=0)) ** 2
    ).sum()


@pytest.mark.parametrize(
    ("hotel_hirings", "used"), [([10] * 30 + [9, 8, 0], 4), ([3, 3], 1)]
)
def test_uses_as_many_segments_as_distinct_profiles_allow(
    spark, tables, hotel_hirings, used
):
    rows = [
        {
            "municipio": town,
            "subclasse": "5510801" if i < num_hotel_hirings else "111301",
        }
        for town, num_hotel_hirings in enumerate(hotel_hirings)
        for i in range(10)
    ]
    assignments = peers.municipality_segments(
        spark, tables(job_movements=movements(*rows))
    ).collect()
    assert len(assignments) == len(hotel_hirings)
    assert {row.segment for row in assignments} == set(range(used))


def test_seasonal_decomposition_sums_to_original_series(spark, any_dir):
    result_df = seasons.seasonally_adjusted_balance(spark, any_dir)
    towns_df = result_df.where("scope = 'town'").select(
        "municipio", "competenciamov", "saldo"
    )
    assert_matches_sql(
        towns_df,
        f"SELECT municipio, competenciamov, saldo FROM ({CUMULATIVE_JOB_BALANCE})",
        any_dir,
    )

    result_pdf = to_pandas(result_df)
    np.testing.assert_allclose(
        result_pdf.trend + result_pdf.season + result_pdf.irregular,
        result_pdf.saldo,
        atol=1e-9,
    )
    np.testing.assert_allclose(
        result_pdf.adjusted + result_pdf.season, result_pdf.saldo, atol=1e-9
    )
    year_pdf = result_pdf[result_pdf.competenciamov // 100 == 2023]
    np.testing.assert_allclose(
        year_pdf.groupby(["municipio", "atividade"], dropna=False).season.sum(),
        0,
        atol=1e-9,
    )
    query = f"SELECT atividade, sum(sign)::BIGINT AS saldo FROM {MOVEMENTS} WHERE data IS NOT NULL GROUP BY 1"
    assert result_pdf.groupby("atividade").saldo.sum().to_dict() == dict(
        query_ground_truth(any_dir, query).dropna().to_numpy()
    )


def test_composite_index_matches_first_principal_component(spark, any_dir):
    matrix = build_indicator_matrix(any_dir).dropna(how="all")
    z_scores = ((matrix - matrix.mean()) / matrix.std(ddof=0)).fillna(0).to_numpy()
    weights = np.linalg.svd(z_scores, full_matrices=False).Vh[0]
    result_pdf = to_pandas(wellbeing_composite_index(spark, any_dir)).sort_values(
        ["area_id", "ano"]
    )

    assert result_pdf.variables.tolist() == matrix.count(axis=1).tolist()
    np.testing.assert_allclose(
        result_pdf.composite, 100 + 10 * z_scores @ weights * np.sign(weights.sum())
    )


def test_constant_variable_has_zero_weight(spark, tables):
    rows = [(area, None, "Luz", "0,1", 2022, None, None) for area in (1, 2, 2, 2)]
    rows += [
        (area, None, "Via", value, 2022, None, None)
        for area, value in [(1, "0,2"), (2, "0,8"), (3, "n/d")]
    ]
    index_rows = (
        wellbeing_composite_index(spark, tables(wellbeing_indicators=rows))
        .orderBy("area_id")
        .collect()
    )
    assert [row.composite for row in index_rows] == pytest.approx([90, 110])


def test_wellbeing_models_handle_high_dimensional_input(spark, tables):
    values = ["0,2", "0,8"] * 10
    rows = [
        (area, None, f"v{n:03}", value, 2020, None, None)
        for area, value in enumerate(values)
        for n in range(144)
    ]
    rows += [
        (0, None, f"without a number {n}", "n/d", 2020, None, None) for n in range(6)
    ]
    input_dir = tables(wellbeing_indicators=rows)
    index_rows = (
        wellbeing_composite_index(spark, input_dir).orderBy("area_id").collect()
    )
    assert [row.composite for row in index_rows] == pytest.approx([-20, 220] * 10)
    imputed_pdf = to_pandas(wellbeing_gap_fill(spark, input_dir))
    assert len(imputed_pdf) == 2 * 144 + 20 * 6
    np.testing.assert_allclose(
        imputed_pdf.estimate, imputed_pdf.actual.fillna(0.5), atol=0.01
    )


def get_holdout_and_missing_cells(data_dir: str) -> pd.DataFrame:
    matrix = build_indicator_matrix(data_dir)
    cells = matrix.melt(ignore_index=False).reset_index()
    is_holdout = (
        cells.area_id + cells.ano + matrix.columns.get_indexer(cells.variavel)
    ) % 10 == 0
    cells["baseline"] = cells.variavel.map(
        cells[~is_holdout].groupby("variavel").value.mean()
    )
    return cells[is_holdout | cells.value.isna()]


def test_imputes_exactly_the_holdout_and_missing_cells(spark, any_dir):
    imputed_pdf = to_pandas(wellbeing_gap_fill(spark, any_dir))
    joined_pdf = imputed_pdf.merge(
        get_holdout_and_missing_cells(any_dir),
        how="outer",
        validate="one_to_one",
        indicator="side",
    )
    assert (joined_pdf.side == "both").all()
    assert joined_pdf.estimate.between(0, 1).all()
    np.testing.assert_allclose(joined_pdf.actual, joined_pdf.value)


def test_imputation_outperforms_mean_baseline_on_holdout(spark, data_dir):
    holdout_pdf = (
        to_pandas(wellbeing_gap_fill(spark, data_dir))
        .merge(get_holdout_and_missing_cells(data_dir))
        .dropna()
    )
    assert rmse(holdout_pdf.estimate, holdout_pdf.actual) < 0.5 * rmse(
        holdout_pdf.baseline, holdout_pdf.actual
    )
