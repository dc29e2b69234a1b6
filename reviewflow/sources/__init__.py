"""Readers for the ratings topic, landed rating files and the movie catalog."""
