"""Column names and constants shared by the stock and investor jobs."""

SEED = 42
TRADING_DAYS_PER_YEAR = 252

# Key and value columns of a daily price bar.
BAR_KEY = ("stock", "trade_date")
PRICE_VALUES = (
    "open_price",
    "high_price",
    "low_price",
    "close_price",
    "adj_close",
    "volume",
)

# Risk levels from lowest to highest. Models index their classes alphabetically.
STOCK_LEVELS = ("Low Risk", "Medium Risk", "High Risk")
INVESTOR_LEVELS = ("Conservative", "Moderate", "Aggressive")
STOCK_CLASSES = tuple(sorted(STOCK_LEVELS))
INVESTOR_CLASSES = tuple(sorted(INVESTOR_LEVELS))

# Questionnaire answer columns, in form order.
ANSWERS = (
    "gender",
    "age",
    "investment_avenues",
    "mutual_funds",
    "equity_market",
    "debentures",
    "government_bonds",
    "fixed_deposits",
    "ppf",
    "gold",
    "stock_market",
    "factor",
    "objective",
    "purpose",
    "duration",
    "invest_monitor",
    "expect",
    "avenue",
    "what_are_your_savings_objectives",
    "reason_equity",
    "reason_mutual",
    "reason_bonds",
    "reason_fd",
    "source",
)
RATINGS = (
    "mutual_funds",
    "equity_market",
    "debentures",
    "government_bonds",
    "fixed_deposits",
    "ppf",
    "gold",
)
NUMERIC_ANSWERS = ("age", *RATINGS)
CATEGORICAL_ANSWERS = tuple(
    answer for answer in ANSWERS if answer not in NUMERIC_ANSWERS
)

# Integer range the form allows for each numeric answer.
FORM_RANGES = {"age": range(18, 71), **dict.fromkeys(RATINGS, range(1, 8))}

# Columns derived from the answers. They feed the risk rules, so classifiers must exclude them to avoid target leakage.
PREFERENCE_FEATURES = (
    "total_investment_score",
    "preferred_safe_assets",
    "preferred_market_assets",
    "investment_diversification_score",
    "age_group",
)
