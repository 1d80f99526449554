"""Business rules of the savings measurement, kept in one place as plain values.

Every operator takes these as default parameters, so a caller can change a rule
without touching code.
"""

# Value added tax added to net order prices before comparing with shop prices.
VAT_FACTOR = 1.19

# Goods: saving rates kept in the weekly summary (strict bounds).
WEEKLY_RATE_BAND = (-0.5, 0.6)
# Monthly summary: saving rates kept (strict bounds).
MONTHLY_RATE_BAND = (-2.0, 0.8)
# Fuel: plausible station list prices (strict) and paid prices per litre (inclusive).
LIST_PRICE_BAND = (200.0, 2000.0)
PAID_PRICE_BAND = (200.0, 3000.0)

# Quote cleaning: percent deviation from the product mean that sends a product to review.
OUTLIER_LIMITS = (-70.0, 70.0)
# Product review list: saving rates above this look too good to be true.
SUSPICIOUS_RATE = 0.6

# Pareto ranking of products: share of spend and look-back in months.
PARETO_SHARE = 0.8
PARETO_MONTHS = 6

# Orders that count as framework-agreement purchases.
FRAMEWORK_JUSTIFY_TYPE = 703
INTEGRATED_FLAG = 2
ACCEPTED_BUYER_STATUS = (4, 5, 6, 7, 12)
LOCAL_CURRENCY = "CLP"

# The bottled-gas framework agreement; its lines are priced by the gas flow.
GAS_AGREEMENT_ID = 5810

# Historical hardware savings leave out this product, whose benchmark was wrong.
LEGACY_MISPRICED_HARDWARE = 1634294

# Fuel products: supplier A product codes and supplier B product names to fuel codes.
SUPPLIER_A_FUEL_CODES = {"103": "93", "105": "95", "107": "97", "311": "99"}
SUPPLIER_B_FUEL_NAMES = {
    "GASOLINA 93": "93",
    "GASOLINA 95": "95",
    "GASOLINA 97": "97",
    "PETROLEO DIESEL": "99",
}
SUPPLIER_B_DROPPED_PRODUCT = "KEROSENE"
OTHER_FUEL = "OTHER"

# Fuel statement files: the columns read, and other headers that suppliers gave them.
STATEMENT_COLUMNS = ["supplier", "station_ref", "product", "amount_text", "volume_text", "tax_id",
                     "discount_text", "txn_date_text"]
STATEMENT_HEADERS = {
    "Proveedor": "supplier", "Supplier code": "supplier",
    "EdsSAP": "station_ref", "Estacion": "station_ref",
    "CodProdu": "product", "Producto": "product",
    "MontoTrx": "amount_text", "Monto": "amount_text",
    "VolTrx": "volume_text", "Litros": "volume_text",
    "Rut": "tax_id", "Rut cliente": "tax_id",
    "MONTO_DESC": "discount_text", "Descuento": "discount_text",
    "Fecha": "txn_date_text", "FechaTrx": "txn_date_text",
}
DIESEL_CODE = "99"

# Station feed: fuel keys read from the price object, and the one that is diesel.
STATION_FEED_FUELS = ("93", "95", "97", "DI")
FEED_DIESEL_KEY = "DI"

# Gas feed: catalytic gas and 2 kg cylinders are not compared.
GAS_EXCLUDED_TYPE = "catalitico"
GAS_EXCLUDED_SIZE = 2

# Gas catalogue product types.
GAS_KIND_BY_TYPE = {1: "cylinder", 2: "bulk"}
GAS_OTHER_KIND = "other"

# Fuel price history: a null time of day counts as midnight.
MIDNIGHT = "00:00:00"
# Fuel price history: change times before this date were never recorded.
BACKFILL_SINCE = "2024-01-01"

# Density chart of saving rates.
DENSITY_POINTS = 512

# Gas forecast: held-out weeks and the default horizon past the last observed week.
FORECAST_HOLDOUT_WEEKS = 8
FORECAST_EXTRA_WEEKS = 8
FORECAST_MIN_OBSERVATIONS = 8
# Gas forecast: the KPSS statistic's 5% limit, the most past weeks a model looks back on,
# and the fewest weeks it is fitted to.
KPSS_LIMIT = 0.463
ARIMA_MOST_LAGS = 5
ARIMA_MIN_WEEKS = 16

# Monthly spend matrix: first and last month shown.
PIVOT_FIRST_MONTH = "2023-01-01"
PIVOT_LAST_MONTH = "2024-12-01"

# Agreement label of fuel lines in the consolidated ledger.
FUEL_AGREEMENT = "FUEL"
