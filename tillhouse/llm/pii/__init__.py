"""PII detection and redaction using only built-in column expressions.

High-recall regexes generate candidate spans, which may overlap. Gradient-boosted trees score each
candidate on its format and surrounding words, and a calibrated threshold for each PII kind selects
the spans to redact.
"""
