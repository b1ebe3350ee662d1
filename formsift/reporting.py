"""Logging helpers for reporting job results."""

import logging

_LOGGER = logging.getLogger("formsift")


def _get_logger() -> logging.Logger:
    """Return the package logger, defaulting to stderr because reports are part of job output."""
    if _LOGGER.level == logging.NOTSET:
        _LOGGER.setLevel(logging.INFO)
    if not _LOGGER.hasHandlers():
        handler = logging.StreamHandler()
        handler.setFormatter(logging.Formatter("%(levelname)s %(name)s: %(message)s"))
        _LOGGER.addHandler(handler)
    return _LOGGER


def report(message: str, *args: object) -> None:
    """Log a message at INFO level, with %-style arguments."""
    _get_logger().info(message, *args)


def warn(message: str, *args: object) -> None:
    """Log a warning about an issue that needs investigation."""
    _get_logger().warning(message, *args)
