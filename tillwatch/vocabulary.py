"""Allowed values and formats for feed columns. Source values are in Spanish."""

# Transaction types and statuses.
PAYMENT, REVERSAL, WITHDRAWAL = TRANSACTION_TYPES = ("pago", "reversa", "retiro")
APPROVED, REJECTED, PENDING = TRANSACTION_STATUSES = (
    "aprobado",
    "rechazado",
    "pendiente",
)

# Merchant statuses, and risk levels from low to high.
ACTIVE, INACTIVE, SUSPENDED = MERCHANT_STATUSES = ("activo", "inactivo", "suspendido")
LOW, MEDIUM, HIGH = RISK_LEVELS = ("bajo", "medio", "alto")

# Allowed values for business dimensions.
CHANNELS = ("web", "app", "pos")
CURRENCIES = ("PEN", "USD", "COP", "MXN", "CLP", "ARS")
COUNTRIES = ("PE", "CO", "MX", "CL", "AR")
USER_SEGMENTS = ("premium", "estandar", "nuevo")
MERCHANT_CATEGORIES = (
    "retail",
    "restaurante",
    "farmacia",
    "supermercado",
    "tecnologia",
    "transporte",
    "educacion",
    "salud",
    "entretenimiento",
    "moda",
)

# Regex patterns that must match the entire value.
TRANSACTION_ID_PATTERN = "TXN-[0-9]{8}-[0-9]{5}"
USER_ID_PATTERN = "USR-[0-9]{6}"
MERCHANT_ID_PATTERN = "MCH-[0-9]{5}"
EMAIL_PATTERN = "[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+[.][A-Za-z]{2,}"
PHONE_PATTERN = "[+][0-9]{8,15}"

# Number of distinct IDs the patterns allow, which bounds silver's cardinality at any data volume.
USER_ID_SPACE_SIZE = 10**6
MERCHANT_ID_SPACE_SIZE = 10**5
