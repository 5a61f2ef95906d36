"""DataFrame -> DataFrame building blocks of the jobs.

``grades`` and ``rankings`` work on grade sheets and course stats, ``reviews`` and
``summary`` on reviews and course cards, ``questions`` and ``answers`` on question
logs, ``retrieval`` and ``sentiment`` on vectors and review texts, ``tokens`` and
``advice`` build training sets, prompts and advice texts.
"""
