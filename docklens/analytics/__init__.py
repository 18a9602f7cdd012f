"""Historical analytics: shortages, flows, recurring patterns, timelines and sketches."""
