"""Market basket analysis, plus sketches and sampling for low-cost approximate receipt queries."""
