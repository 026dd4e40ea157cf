"""Train a factor model on historical data, so later yield changes can be scored without refitting."""

from datetime import date

from pyspark.sql.functions import col

from tenorwise.grid import CURVE_KEY
from tenorwise.market import Market
from tenorwise.operators.factors import compute_factor_scores, fit_factors
from tenorwise.operators.scenarios import shock_summary
from tenorwise.plans.joins import Lookup
from tenorwise.sources.results import ResultStore
from tenorwise.sources.saved_stages import model_to_tables


def train_model(market: Market, cutoff_date: date, results: ResultStore) -> None:
    """Fit on the yield changes before ``cutoff_date``, and save the model and its score summary."""
    grid = market.grid
    training_df = market.changes.where(col("obs_date") < cutoff_date)
    model = Lookup(
        fit_factors(training_df, grid, market.settings.components), CURVE_KEY
    )
    summary = shock_summary(compute_factor_scores(training_df, model, grid))
    results.write(**model_to_tables(model.rows, grid), shock_summary=summary)
