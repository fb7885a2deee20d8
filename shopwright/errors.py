"""Exceptions for expected job failures."""


class ShopwrightError(Exception):
    """Base class for all Shopwright exceptions."""


class UnreadablePriceError(ShopwrightError):
    """Raised in strict mode when a price string cannot be parsed as a number."""


class DataQualityError(ShopwrightError):
    """Raised when rows violate enforced data quality rules."""


class ConcurrentChangeError(ShopwrightError):
    """Raised when a concurrent writer commits first. Nothing was changed, so retrying is safe."""
