"""Label values stored in the tables. Comparisons are always case- and whitespace-sensitive."""

# Risk bands.
HIGH_RISK = "HIGH RISK"
MEDIUM_RISK = "MEDIUM RISK"
LOW_RISK = "LOW RISK"
RISK_LEVELS = (HIGH_RISK, MEDIUM_RISK, LOW_RISK)

# Retention action types. The nightly job selects offers; tickets trigger escalations.
PAYMENT_RETRY = "PAYMENT RETRY CAMPAIGN"
RE_ENGAGEMENT = "CUSTOMER RE-ENGAGEMENT"
PRIORITY_SUPPORT = "PRIORITY SUPPORT ESCALATION"
LOYALTY_OFFER = "LOYALTY RETENTION OFFER"
OFFERS = (PAYMENT_RETRY, RE_ENGAGEMENT, PRIORITY_SUPPORT, LOYALTY_OFFER)
ESCALATION = "SUPPORT ESCALATION"

# Reasons recorded with an action.
OFFER_REASON = "Auto-generated by decision intelligence engine"
ESCALATION_REASON = "High-priority support ticket detected on "

# Action priorities, most urgent first.
CRITICAL = "CRITICAL"
HIGH = "HIGH"
NORMAL = "NORMAL"
ACTION_PRIORITIES = (CRITICAL, HIGH, NORMAL)

# Action statuses. CLOSED means carried out and DISMISSED means withheld.
PENDING = "PENDING"
OPEN = "OPEN"
IN_PROGRESS = "IN_PROGRESS"
CLOSED = "CLOSED"
DISMISSED = "DISMISSED"
ACTION_STATUSES = (PENDING, OPEN, IN_PROGRESS, CLOSED, DISMISSED)

# Payments.
SUCCESS = "SUCCESS"
FAILED = "FAILED"
PAYMENT_STATUSES = (SUCCESS, FAILED)
SUBSCRIPTIONS = ("Basic", "Premium", "Enterprise")

# Support tickets.
URGENT_TICKET = "HIGH"
TICKET_PRIORITIES = ("LOW", "MEDIUM", URGENT_TICKET)
RESOLVED = "RESOLVED"

# Customer status and change operations.
ACTIVE = "ACTIVE"
INSERT = "INSERT"
UPDATE = "UPDATE"
DELETE = "DELETE"
