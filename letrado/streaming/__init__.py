"""Assessment events: parsing, quarantine, landing and stream metrics."""
