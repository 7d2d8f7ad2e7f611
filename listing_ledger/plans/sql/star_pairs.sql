-- One row per vote cell that has a star cell at the same place.
SELECT * EXCLUDE (votes, srcs),
    len(list_filter(srcs[place], lambda src: contains(src, 'yellow'))) AS stars,
    regexp_replace(votes[place], '^[\pZ\t-\r\x1c-\x1f\x85]+|[\pZ\t-\r\x1c-\x1f\x85]+$', '', 'g') AS vote_text
FROM (SELECT *, unnest(generate_series(1, least(len(votes), len(srcs)))) AS place FROM star_cells)
