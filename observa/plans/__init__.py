"""Domain jobs as pure DataFrame-to-DataFrame functions; reading and writing stay outside."""
