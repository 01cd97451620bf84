"""Point-in-time feature tables built from each user's prior views, taps and payments."""
