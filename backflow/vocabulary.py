"""Categorical values used in payment data. Values are in Spanish, as sent by the source systems."""

# Transaction types.
PAYMENT = "pago"
REVERSAL = "reversa"
WITHDRAWAL = "retiro"

# Transaction statuses.
APPROVED = "aprobado"
REJECTED = "rechazado"
PENDING = "pendiente"

# Placeholder for a reversal's missing reference ID.
NO_REFERENCE = "SIN_REFERENCIA"

# Allowed values for the categorical columns.
CURRENCIES = ("PEN", "USD", "COP", "MXN", "CLP", "ARS")
CHANNELS = ("web", "app", "pos")
TRANSACTION_TYPES = (PAYMENT, REVERSAL, WITHDRAWAL)
STATUSES = (APPROVED, REJECTED, PENDING)
COUNTRIES = ("PE", "CO", "MX", "CL", "AR")

# Statuses of merchants that should not be taking payments.
BLOCKED_STATUSES = ("inactivo", "suspendido")

# Case verdict for fraud confirmed by investigators.
CONFIRMED = "confirmado"

# Staff-assigned merchant risk levels, from low to high.
RISK_LEVELS = ("bajo", "medio", "alto")

# Maps lowercase country names to two-letter codes.
COUNTRY_CODES = {
    "peru": "PE",
    "perú": "PE",
    "colombia": "CO",
    "mexico": "MX",
    "méxico": "MX",
    "chile": "CL",
    "argentina": "AR",
}

# Channel display names.
CHANNEL_NAMES = {
    "web": "Portal Web",
    "app": "Aplicación Móvil",
    "pos": "Punto de Venta Físico",
}
