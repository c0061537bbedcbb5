-- All current documents as paths and values.
-- uses: document_leaves
SELECT * EXCLUDE (kinds) FROM document_leaves
