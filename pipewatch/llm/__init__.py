"""Operations that turn a crawl into training data for language models.

Nothing else in the library imports this package.
"""
