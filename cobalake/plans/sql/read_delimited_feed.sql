SELECT * FROM drafts
