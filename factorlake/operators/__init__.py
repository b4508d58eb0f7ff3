"""Generic DataFrame operators; they know nothing about finance."""
