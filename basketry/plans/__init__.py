"""Multi-step plans: level-wise mining, reports, pair extraction."""
