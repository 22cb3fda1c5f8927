"""Keys and labels shared across layers."""

PRODUCT_KEY = ["category_name", "parent_asin"]

DISSATISFACTION = "Dissatisfaction"
NEUTRAL = "Neutral"
SATISFACTION = "Satisfaction"
COHORTS = (DISSATISFACTION, SATISFACTION)

# Ordered by ascending price.
PRICE_BANDS = ("Budget", "Lower mid", "Upper mid", "Premium", "Very premium")
PREMIUM_BANDS = PRICE_BANDS[3:]

HIGHEST_PRIORITY = "Highest priority"
PRIORITY_REVIEW = "Priority review"
MONITOR = "Monitor"
ACTIONABLE_PRIORITIES = (HIGHEST_PRIORITY, PRIORITY_REVIEW)

# Cohorts are compared within a stratum. Each document is a chunk of reviews from one product group.
STRATUM_KEY = ["verified_purchase", "price_band", "issue_priority_level"]
PRODUCT_GROUP_KEY = ["sentiment_cohort", *STRATUM_KEY, "parent_asin"]
SEGMENT_KEY = ["sentiment_cohort", "price_band", "issue_priority_level"]

# Delimits the reviews within a document.
REVIEW_SEPARATOR = " review_boundary "
