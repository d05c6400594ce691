"""Business-facing display labels used in results and reports."""

# Rule-based value levels in descending order: high, medium, ordinary and low value.
HIGH_VALUE = "高价值客户"
MEDIUM_VALUE = "中价值客户"
ORDINARY_VALUE = "一般价值客户"
LOW_VALUE = "低价值客户"
VALUE_LEVELS = (HIGH_VALUE, MEDIUM_VALUE, ORDINARY_VALUE, LOW_VALUE)

# Cluster names: core and churn-risk customers, plus two labels shared with the value levels.
CORE = "核心客户"
CHURN_RISK = "潜在流失客户"
CLUSTER_NAMES_BY_NUMBER = (HIGH_VALUE, ORDINARY_VALUE, CORE, CHURN_RISK)
CLUSTER_NAMES_BY_RANK = (HIGH_VALUE, CORE, ORDINARY_VALUE, CHURN_RISK)

# Labels by gender code (male, female) and by repeat flag (repeat, one-time), and the cluster ID prefix.
GENDER_NAMES = {1: "男性", 2: "女性"}
REPEAT_NAMES = {1: "复购客户", 0: "非复购客户"}
CLUSTER_PREFIX = "聚类_"

# Placeholders for a subtotal, a customer with no score on a given date, and an unknown payer or channel.
ALL = "all"
NO_LEVEL = "none"
UNKNOWN = "unknown"

# Action names used by the campaign team.
CAMPAIGN_ACTIONS = (
    "win_back_offer",
    "retention_call",
    "loyalty_reward",
    "upsell_bundle",
    "top_up_coupon",
    "newsletter",
)
