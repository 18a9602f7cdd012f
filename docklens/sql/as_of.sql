TIMESTAMPTZ '2025-04-07 09:30:00+00'
