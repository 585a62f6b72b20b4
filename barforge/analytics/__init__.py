"""Screens, signals and risk measures computed from the published bars."""
