"""The three model layers built on published bars: staging, metrics and the daily snapshot."""
