"""Estimate the effect of a discount on order size, controlling for customer and product fixed effects.

Some customers and products are discounted more often than others, so the raw difference in means is
confounded. This module fits ``outcome ~ discount + customer + product`` by least squares.

There are too many fixed effects for a coefficient vector, and none is needed: the effect is obtained by
regressing the residualized outcome on the residualized discount (Frisch-Waugh-Lovell). Customer effects are
removed exactly by demeaning. The remaining linear system for the product effects is solved with the
single-reduction conjugate gradient method of Chronopoulos and Gear (1989). Its vectors are DataFrames, and each
iteration runs two joins over the customer-product cells and collects only a few sums to the driver.

The discount and the outcomes are all called *variables*. For each, ``square_<name>`` is its sum of squares and
``cross_<name>`` is its sum of cross products with the discount.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, monotonically_increasing_id

from tillbook.operators.joins import Lookup, lookup_join
from tillbook.operators.metrics import Metrics, group_metrics, stack_rows
from tillbook.schema import NO, PRODUCT_KEY, YES
from tillbook.workspace import CheckpointedFrame, pin

# A variable has converged when another step could explain only this fraction of its residual sum of squares.
TOLERANCE = 1e-13
# A residual sum of squares below this fraction of the original sum is treated as rounding error.
NOISE_THRESHOLD = 1e-11


def adjusted_discount_effect(
    sales: DataFrame, outcomes: Sequence[str] = ("quantity", "total_spent")
) -> DataFrame:
    """Return the raw and adjusted difference between discounted and undiscounted orders for each outcome.

    The adjusted difference is null if the discount is collinear with the customer and product fixed effects.
    """
    status = col("discount_applied")
    variables = ["discount", *outcomes]
    known = sales.filter(status.isin(YES, NO)).withColumns(
        {
            "discount": (status == YES).cast("double"),
            **{name: col(name).cast("double") for name in outcomes},
        }
    )
    terms = {"orders": "1"}
    for name in variables:
        terms |= {
            name: name,
            f"square_{name}": f"{name} * {name}",
            f"cross_{name}": f"{name} * discount",
        }
    cells = pin(
        group_metrics(known, ["customer_id", *PRODUCT_KEY], _sum_metrics(terms)),
        **_sum_metrics({name: name for name in terms}),
    )

    totals = cells.metrics
    num_treated = totals["discount"]
    num_control = totals["orders"] - totals["discount"]
    raw, adjusted = {}, {}
    if num_treated and num_control:
        for name in outcomes:
            raw[name] = (
                totals[f"cross_{name}"] / num_treated
                - (totals[name] - totals[f"cross_{name}"]) / num_control
            )
        adjusted = _estimate_discount_effects(_LinearSystem(cells, variables), totals)
    rows = {
        name: {
            "orders": lit(totals["orders"]).cast("long"),
            "raw_difference": lit(raw.get(name)).cast("double"),
            "adjusted_difference": lit(adjusted.get(name)).cast("double"),
        }
        for name in outcomes
    }
    return sales.sparkSession.range(1, numPartitions=1).select(
        stack_rows("outcome", rows)
    )


def _sum_metrics(terms: Mapping[str, str]) -> Metrics:
    return {name: expr(f"coalesce(sum({term}), 0)") for name, term in terms.items()}


class _LinearSystem:
    """The linear system for the product fixed effects after demeaning by customer.

    ``equations`` has one row per product, with the matrix ``diagonal`` and each variable's right-hand
    side as ``target_<name>``. The full product-by-product matrix is never materialized.
    ``within`` holds the within-customer sums of squares and cross products.
    """

    def __init__(self, cells: CheckpointedFrame, variables: Sequence[str]):
        self.variables = variables

        within = {}
        for name in variables:
            within[f"square_{name}"] = f"square_{name} - {name} * {name} / orders"
            within[f"cross_{name}"] = f"cross_{name} - {name} * discount / orders"
        per_customer = group_metrics(
            cells.frame,
            ["customer_id"],
            _sum_metrics({name: name for name in cells.metrics}),
        )
        customers = pin(
            per_customer.withColumn("customer", monotonically_increasing_id()),
            **_sum_metrics(within),
        )
        self.within = customers.metrics
        self._few_customers = customers.small
        self._customer_counts = customers.frame.withColumnRenamed("orders", "count")

        mean_exprs = [f"{name} / orders AS mean_{name}" for name in variables]
        customer_means = customers.frame.selectExpr(
            "customer_id", "customer", "orders AS customer_orders", *mean_exprs
        )
        joined = self._join_customers(cells.frame, customer_means, "customer_id")
        weighted = joined.selectExpr("*", "orders / customer_orders AS share")

        targets = {
            f"target_{name}": f"{name} - orders * mean_{name}" for name in variables
        }
        per_product = group_metrics(
            weighted,
            PRODUCT_KEY,
            _sum_metrics({"diagonal": "orders * (1 - share)", **targets}),
        )
        # Drop products whose customers buy nothing else, since the customer fixed effects absorb them.
        self.equations = pin(
            per_product.filter("diagonal > 0").withColumn(
                "product", monotonically_increasing_id()
            )
        )

        product_ids = Lookup(
            self.equations.frame.select(*PRODUCT_KEY, "product"),
            PRODUCT_KEY,
            self.equations.small,
        )
        links = lookup_join(weighted.filter("share < 1"), product_ids).select(
            "customer", "product", "orders", "share"
        )
        self._links = pin(links).frame
        self._product_counts = self._links.groupBy("product").count()

    def _join_customers(
        self, cells: DataFrame, per_customer: DataFrame, key: str
    ) -> DataFrame:
        return lookup_join(
            cells,
            Lookup(per_customer, [key], self._few_customers),
            key_counts=self._customer_counts,
        )

    def _join_products(self, df: DataFrame, per_product: DataFrame) -> DataFrame:
        lookup = Lookup(per_product, ["product"], self.equations.small)
        return lookup_join(df, lookup, key_counts=self._product_counts)

    def with_response(self, state: DataFrame) -> DataFrame:
        """Add ``response_<name>``, the matrix multiplied by ``trial_<name>``, to a per-product DataFrame."""
        trials = state.select("product", *(f"trial_{name}" for name in self.variables))
        with_trials = self._join_products(self._links, trials)
        means = group_metrics(
            with_trials,
            ["customer"],
            _sum_metrics({name: f"share * trial_{name}" for name in self.variables}),
        )
        with_means = self._join_customers(self._links, means, "customer")
        projection_terms = {
            f"echo_{name}": f"orders * {name}" for name in self.variables
        }
        projections = group_metrics(
            with_means,
            ["product"],
            _sum_metrics({"orders": "orders", **projection_terms}),
        )
        return self._join_products(projections, state).selectExpr(
            *state.columns,
            *(
                f"orders * trial_{name} - echo_{name} AS response_{name}"
                for name in self.variables
            ),
        )


@dataclass
class _ConjugateGradientState:
    """Conjugate gradient state for one variable. Holds the scalars and builds SQL expressions for the vectors."""

    name: str
    gradient: float = 0.0
    step: float = 0.0
    momentum: float = 0.0

    def start(self) -> list[str]:
        """Return SQL expressions for the initial vectors, with all fixed effects set to zero."""
        zeros = [
            f"0D AS {vector}_{self.name}"
            for vector in ("constant", "direction", "change")
        ]
        return [*zeros, *self._with_residual(f"target_{self.name}")]

    def measures(self) -> dict[str, str]:
        """Return the terms to sum over products: two for the step size and two for the explained variation.

        Including the residuals makes the error in the latter second order, which halves the number of iterations.
        """
        name = self.name
        return {
            f"gradient_{name}": f"trial_{name} * residual_{name}",
            f"curvature_{name}": f"trial_{name} * response_{name}",
            f"square_{name}": f"(target_{name} + residual_{name}) * constant_{name}",
            f"cross_{name}": f"target_discount * constant_{name} + constant_discount * residual_{name}",
        }

    def choose_step(self, metrics: Mapping[str, float], solved_below: float) -> None:
        """Set the next step size, which is 0 once the variable has converged."""
        gradient = metrics[f"gradient_{self.name}"]
        curvature = metrics[f"curvature_{self.name}"]
        self.momentum = gradient / self.gradient if self.step else 0.0
        if self.step:
            curvature -= self.momentum * gradient / self.step
        self.gradient = gradient
        self.step = (
            gradient / curvature if gradient > solved_below and curvature > 0 else 0.0
        )

    def take_step(self) -> list[str]:
        """Return SQL expressions for the vectors after applying the chosen step."""
        name = self.name
        step = f"{self.step!r}D"
        momentum = f"{self.momentum!r}D"
        direction = f"(trial_{name} + {momentum} * direction_{name})"
        change = f"(response_{name} + {momentum} * change_{name})"
        return [
            f"constant_{name} + {step} * {direction} AS constant_{name}",
            f"{direction} AS direction_{name}",
            f"{change} AS change_{name}",
            *self._with_residual(f"(residual_{name} - {step} * {change})"),
        ]

    def _with_residual(self, residual: str) -> list[str]:
        name = self.name
        return [
            f"target_{name}",
            f"{residual} AS residual_{name}",
            f"{residual} / diagonal AS trial_{name}",
        ]


def _estimate_discount_effects(
    system: _LinearSystem, totals: Mapping[str, float]
) -> dict[str, float]:
    """Return the discount coefficient per variable, or an empty dict if the fixed effects absorb the discount."""
    solvers = [_ConjugateGradientState(name) for name in system.variables]
    metrics = _sum_metrics(
        {name: term for solver in solvers for name, term in solver.measures().items()}
    )
    state, vectors = system.equations, [
        vector for solver in solvers for vector in solver.start()
    ]
    while True:
        state = pin(
            system.with_response(
                state.frame.selectExpr("product", "diagonal", *vectors)
            ),
            **metrics,
        )
        residual_sums = {
            name: total - state.metrics[name] for name, total in system.within.items()
        }
        if (
            residual_sums["square_discount"]
            <= NOISE_THRESHOLD * system.within["square_discount"]
        ):
            return {}
        for solver in solvers:
            key = f"square_{solver.name}"
            solver.choose_step(
                state.metrics,
                solved_below=TOLERANCE
                * max(residual_sums[key], NOISE_THRESHOLD * totals[key]),
            )
        if not any(solver.step for solver in solvers):
            return {
                name: residual_sums[f"cross_{name}"] / residual_sums["square_discount"]
                for name in system.variables
            }
        vectors = [vector for solver in solvers for vector in solver.take_step()]
